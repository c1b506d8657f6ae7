, listed AS (
    SELECT tabela AS t, CASE tabela WHEN 'stg_vendas' THEN id_vendas END AS id_vendas,
           CASE tabela WHEN 'stg_vendas' THEN NULL ELSE nullif(trim(regexp_replace(cliente, '[ \t\n\x0B\f\r]+', ' ', 'g')), '') END AS cliente,
           CASE tabela WHEN 'stg_vendas' THEN NULL ELSE nullif(trim(regexp_replace(veiculo, '[ \t\n\x0B\f\r]+', ' ', 'g')), '') END AS veiculo,
           valor_pago, 0 AS ours
    FROM copias_vendas WHERE tabela IN ('stg_vendas', 'lista_veiculos_compra_clientes')
    UNION ALL SELECT 'stg_vendas', id_vendas, NULL, NULL, valor_pago, 1 FROM silver_sales
    UNION ALL SELECT 'lista_veiculos_compra_clientes', NULL, c.cliente, v.nome, s.valor_pago, 1
        FROM silver_sales s LEFT JOIN silver_customers c ON c.id_clientes = s.id_clientes
        LEFT JOIN silver_vehicles v ON v.id_veiculos = s.id_veiculos),
compared AS (
    SELECT t AS tabela_comparada, id_vendas, cliente, veiculo, count(*) FILTER (ours = 1) AS qtd_canonico,
           count(*) FILTER (ours = 0) AS qtd_comparado, sum(valor_pago) FILTER (ours = 1) AS total_canonico,
           sum(valor_pago) FILTER (ours = 0) AS total_comparado
    FROM listed GROUP BY ALL)
SELECT *, abs(coalesce(total_canonico, 0) - coalesce(total_comparado, 0)) AS diferenca_absoluta
FROM compared WHERE qtd_canonico <> qtd_comparado OR diferenca_absoluta > 0.01
