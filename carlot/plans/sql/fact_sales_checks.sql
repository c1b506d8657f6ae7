SELECT verificacao, falhas, 'error' AS severidade,
       CASE WHEN falhas = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'unique:id_vendas' AS verificacao,
           (SELECT count(*) FROM (SELECT id_vendas FROM fact_sales WHERE id_vendas IS NOT NULL
                                  GROUP BY id_vendas HAVING count(*) > 1)) AS falhas
    UNION ALL SELECT 'not_null:id_vendas', count(*) FILTER (WHERE id_vendas IS NULL) FROM fact_sales
    UNION ALL SELECT 'not_null:id_veiculos', count(*) FILTER (WHERE id_veiculos IS NULL) FROM fact_sales
    UNION ALL SELECT 'not_null:id_vendedores', count(*) FILTER (WHERE id_vendedores IS NULL) FROM fact_sales
    UNION ALL SELECT 'not_null:id_clientes', count(*) FILTER (WHERE id_clientes IS NULL) FROM fact_sales
    UNION ALL SELECT 'not_null:id_concessionarias', count(*) FILTER (WHERE id_concessionarias IS NULL) FROM fact_sales
    UNION ALL SELECT 'not_null:valor_pago', count(*) FILTER (WHERE valor_pago IS NULL) FROM fact_sales
    UNION ALL SELECT 'relationships:id_veiculos', count(*) FROM fact_sales f
        WHERE f.id_veiculos IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_vehicle p WHERE p.id_veiculos = f.id_veiculos)
    UNION ALL SELECT 'relationships:id_vendedores', count(*) FROM fact_sales f
        WHERE f.id_vendedores IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_seller p WHERE p.id_vendedores = f.id_vendedores)
    UNION ALL SELECT 'relationships:id_clientes', count(*) FROM fact_sales f
        WHERE f.id_clientes IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.id_clientes = f.id_clientes)
    UNION ALL SELECT 'relationships:id_concessionarias', count(*) FROM fact_sales f
        WHERE f.id_concessionarias IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_dealership p
                          WHERE p.id_concessionarias = f.id_concessionarias)
    UNION ALL SELECT 'relationships:id_regiao', count(*) FROM fact_sales f
        WHERE f.id_regiao IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_region p WHERE p.id_regiao = f.id_regiao)
    UNION ALL SELECT 'relationships:id_seguimento', count(*) FROM fact_sales f
        WHERE f.id_seguimento IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_segment p WHERE p.id_seguimento = f.id_seguimento)
    UNION ALL SELECT 'positive_value:valor_pago', count(*) FILTER (WHERE valor_pago <= 0) FROM fact_sales
    UNION ALL SELECT 'accepted_range:percentual_desconto',
        count(*) FILTER (WHERE percentual_desconto < -1 OR percentual_desconto > 1) FROM fact_sales
    UNION ALL SELECT 'accepted_values:classificacao_desconto',
        count(*) FILTER (WHERE classificacao_desconto NOT IN ('com_desconto', 'sem_desconto',
                                                                'com_acrescimo'))
        FROM fact_sales
) AS c
