SELECT * FROM (
    SELECT n.tabela AS tabela_comparada, s.q AS qtd_canonico, count(c.tabela) AS qtd_comparado,
           s.t AS total_canonico, sum(c.valor_pago) AS total_comparado, abs(s.t - sum(c.valor_pago)) AS diferenca_absoluta
    FROM (VALUES ('stg_vendas'), ('lista_veiculos_compra_clientes')) n(tabela)
    CROSS JOIN (SELECT count(*) AS q, sum(valor_pago) AS t FROM silver_sales) s
    LEFT JOIN copias_vendas c ON c.tabela = n.tabela GROUP BY n.tabela, s.q, s.t)
WHERE qtd_canonico <> qtd_comparado OR diferenca_absoluta > 0.01
