SELECT s.id_vendas, s.id_veiculos, s.data_venda
FROM silver_sales s
WHERE s.id_veiculos IS NULL OR NOT EXISTS (SELECT 1 FROM silver_vehicles p WHERE p.id_veiculos = s.id_veiculos)
