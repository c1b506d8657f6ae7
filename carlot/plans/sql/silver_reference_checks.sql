SELECT 'silver_cities' AS tabela, 'id_estados' AS coluna, c.id_estados AS valor, count(*) AS linhas
FROM silver_cities c
WHERE c.id_estados IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_states p WHERE p.id_estados = c.id_estados)
GROUP BY c.id_estados
UNION ALL
SELECT 'silver_dealerships', 'id_cidades', d.id_cidades, count(*)
FROM silver_dealerships d
WHERE d.id_cidades IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_cities p WHERE p.id_cidades = d.id_cidades)
GROUP BY d.id_cidades
UNION ALL
SELECT 'silver_customers', 'id_concessionarias', c.id_concessionarias, count(*)
FROM silver_customers c
WHERE c.id_concessionarias IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_dealerships p
                  WHERE p.id_concessionarias = c.id_concessionarias)
GROUP BY c.id_concessionarias
UNION ALL
SELECT 'silver_sellers', 'id_concessionarias', s.id_concessionarias, count(*)
FROM silver_sellers s
WHERE s.id_concessionarias IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_dealerships p
                  WHERE p.id_concessionarias = s.id_concessionarias)
GROUP BY s.id_concessionarias
