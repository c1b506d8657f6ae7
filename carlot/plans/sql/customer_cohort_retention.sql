, bought AS (
    SELECT *, min(data_venda) OVER (PARTITION BY id_clientes) AS entrada
    FROM silver_sales WHERE id_clientes IS NOT NULL AND data_venda IS NOT NULL)
SELECT strftime(b.entrada, '%Y-%m') AS coorte,
       CAST(date_diff('month', b.entrada, b.data_venda) AS INTEGER) AS meses_desde_entrada,
       any_value(c.n) AS clientes_coorte, count(DISTINCT b.id_clientes) AS clientes_ativos,
       count(DISTINCT b.id_clientes) / any_value(c.n) AS taxa_retencao, count(*) AS quantidade_vendas,
       sum(b.valor_pago) AS receita_total
FROM bought b JOIN (SELECT strftime(entrada, '%Y-%m') AS m, count(DISTINCT id_clientes) AS n FROM bought GROUP BY 1) c
  ON c.m = strftime(b.entrada, '%Y-%m')
GROUP BY 1, 2
