SELECT verificacao, falhas, 'error' AS severidade,
       CASE WHEN falhas = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'unique:id_vendas' AS verificacao,
           (SELECT count(*) FROM (SELECT id_vendas FROM silver_sales WHERE id_vendas IS NOT NULL
                                  GROUP BY id_vendas HAVING count(*) > 1)) AS falhas
    UNION ALL SELECT 'not_null:id_vendas', count(*) FILTER (WHERE id_vendas IS NULL) FROM silver_sales
    UNION ALL SELECT 'not_null:id_veiculos', count(*) FILTER (WHERE id_veiculos IS NULL) FROM silver_sales
    UNION ALL SELECT 'not_null:id_concessionarias', count(*) FILTER (WHERE id_concessionarias IS NULL) FROM silver_sales
    UNION ALL SELECT 'not_null:id_vendedores', count(*) FILTER (WHERE id_vendedores IS NULL) FROM silver_sales
    UNION ALL SELECT 'not_null:id_clientes', count(*) FILTER (WHERE id_clientes IS NULL) FROM silver_sales
    UNION ALL SELECT 'not_null:valor_pago', count(*) FILTER (WHERE valor_pago IS NULL) FROM silver_sales
    UNION ALL SELECT 'not_null:data_venda', count(*) FILTER (WHERE data_venda IS NULL) FROM silver_sales
    UNION ALL SELECT 'relationships:id_veiculos', count(*) FROM silver_sales s
        WHERE s.id_veiculos IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM silver_vehicles p WHERE p.id_veiculos = s.id_veiculos)
    UNION ALL SELECT 'relationships:id_concessionarias', count(*) FROM silver_sales s
        WHERE s.id_concessionarias IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM silver_dealerships p
                          WHERE p.id_concessionarias = s.id_concessionarias)
    UNION ALL SELECT 'relationships:id_vendedores', count(*) FROM silver_sales s
        WHERE s.id_vendedores IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM silver_sellers p WHERE p.id_vendedores = s.id_vendedores)
    UNION ALL SELECT 'relationships:id_clientes', count(*) FROM silver_sales s
        WHERE s.id_clientes IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM silver_customers p WHERE p.id_clientes = s.id_clientes)
    UNION ALL SELECT 'positive_value:valor_pago', count(*) FILTER (WHERE valor_pago <= 0) FROM silver_sales
    UNION ALL SELECT 'not_far_future_date:data_venda',
        count(*) FILTER (WHERE data_venda > (SELECT CAST(today + INTERVAL 1 DAY AS TIMESTAMP) FROM run_date))
        FROM silver_sales
    UNION ALL SELECT 'not_before_column:data_atualizacao',
        count(*) FILTER (WHERE data_atualizacao < data_inclusao) FROM silver_sales
) AS c
