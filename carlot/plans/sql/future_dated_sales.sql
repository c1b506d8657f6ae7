SELECT id_vendas, coluna, valor FROM (
    SELECT id_vendas, 'data_venda' AS coluna, data_venda AS valor FROM silver_sales
    UNION ALL
    SELECT id_vendas, '_source_modified_at', _source_modified_at FROM silver_sales
) AS s
WHERE valor > (SELECT CAST(today + INTERVAL 1 DAY AS TIMESTAMP) FROM run_date)
