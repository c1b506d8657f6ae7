SELECT * FROM (
    SELECT t.tabela_comparada, (SELECT count(*) FROM silver_customers) AS qtd_canonico, t.n AS qtd_comparado,
           abs((SELECT count(*) FROM silver_customers) - t.n) AS diferenca_absoluta
    FROM (SELECT 'costumer' AS tabela_comparada, count(*) AS n FROM costumer
          UNION ALL SELECT 'stg_costumer', count(*) FROM stg_costumer
          UNION ALL SELECT 'concessionaria_clientes', count(DISTINCT concessionaria || '|' || cliente)
          FROM concessionaria_clientes) t)
WHERE diferenca_absoluta > 0
