SELECT 'regioes_estados' AS lookup, count(*) AS linhas,
       (SELECT count(*) FROM (SELECT sigla FROM regioes_estados WHERE sigla IS NOT NULL
                              GROUP BY sigla HAVING count(*) > 1)) AS chaves_repetidas,
       count(*) FILTER (WHERE sigla IS NULL) AS chaves_nulas
FROM regioes_estados
UNION ALL
SELECT 'segmentos_veiculos', count(*),
       (SELECT count(*) FROM (SELECT segmento FROM current_bands WHERE segmento IS NOT NULL
                              GROUP BY segmento HAVING count(*) > 1)),
       count(*) FILTER (WHERE segmento IS NULL)
FROM current_bands
UNION ALL
SELECT 'tipos_veiculos', count(*),
       (SELECT count(*) FROM (SELECT tipo_origem FROM tipos_veiculos WHERE tipo_origem IS NOT NULL
                              GROUP BY tipo_origem HAVING count(*) > 1)),
       count(*) FILTER (WHERE tipo_origem IS NULL)
FROM tipos_veiculos
