SELECT s.id_vendas, 'cliente' AS referencia, s.id_clientes AS valor, s.data_venda
FROM silver_sales s
WHERE s.id_clientes IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_customers p WHERE p.id_clientes = s.id_clientes)
UNION ALL
SELECT s.id_vendas, 'concessionaria', s.id_concessionarias, s.data_venda
FROM silver_sales s
WHERE s.id_concessionarias IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_dealerships p
                  WHERE p.id_concessionarias = s.id_concessionarias)
UNION ALL
SELECT s.id_vendas, 'veiculo', s.id_veiculos, s.data_venda
FROM silver_sales s
WHERE s.id_veiculos IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_vehicles p WHERE p.id_veiculos = s.id_veiculos)
UNION ALL
SELECT s.id_vendas, 'vendedor', s.id_vendedores, s.data_venda
FROM silver_sales s
WHERE s.id_vendedores IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_sellers p WHERE p.id_vendedores = s.id_vendedores)
