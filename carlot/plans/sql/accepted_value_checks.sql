SELECT tabela, coluna, falhas, 'error' AS severidade, CASE falhas WHEN 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT t.tabela, t.coluna, count(v.valor) AS falhas
      FROM (VALUES ('regioes_estados', 'regiao'), ('silver_states', 'regiao'), ('dim_region', 'regiao'),
                   ('dim_segment', 'segmento'), ('dim_vehicle', 'segmento_veiculo')) t(tabela, coluna)
      LEFT JOIN (SELECT 'regioes_estados' AS tabela, regiao AS valor FROM regioes_estados
                 UNION ALL SELECT 'silver_states', regiao FROM silver_states
                 UNION ALL SELECT 'dim_region', regiao FROM dim_region
                 UNION ALL SELECT 'dim_segment', segmento FROM dim_segment
                 UNION ALL SELECT 'dim_vehicle', segmento_veiculo FROM dim_vehicle) v
        ON v.tabela = t.tabela AND v.valor NOT IN (
            'Litoral', 'Serrana', 'Planalto', 'Campos', 'Fronteira', 'Basico', 'Medio', 'Alto')
      GROUP BY t.tabela, t.coluna)
