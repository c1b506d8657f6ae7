SELECT tipo, count(*) AS veiculos
FROM silver_vehicles v
WHERE NOT EXISTS (SELECT 1 FROM tipos_veiculos t WHERE t.tipo_origem = v.tipo)
GROUP BY tipo
