, listed AS (
    SELECT 'costumer' AS t, id_clientes, NULL AS concessionaria, NULL AS cliente, 0 AS ours FROM costumer
    UNION ALL SELECT 'stg_costumer', id_clientes, NULL, NULL, 0 FROM stg_costumer
    UNION ALL SELECT 'concessionaria_clientes', NULL,
        nullif(trim(regexp_replace(concessionaria, '[ \t\n\x0B\f\r]+', ' ', 'g')), ''),
        nullif(trim(regexp_replace(cliente, '[ \t\n\x0B\f\r]+', ' ', 'g')), ''), 0 FROM concessionaria_clientes
    UNION ALL SELECT t, id_clientes, NULL, NULL, 1 FROM silver_customers, (VALUES ('costumer'), ('stg_costumer')) c(t)
    UNION ALL SELECT 'concessionaria_clientes', NULL, d.concessionaria, c.cliente, 1
        FROM silver_customers c LEFT JOIN silver_dealerships d ON d.id_concessionarias = c.id_concessionarias)
SELECT t AS tabela_comparada, id_clientes, concessionaria, cliente,
       count(*) FILTER (ours = 1) AS qtd_canonico, count(*) FILTER (ours = 0) AS qtd_comparado
FROM listed GROUP BY ALL HAVING qtd_canonico <> qtd_comparado
