SELECT s.id_vendas, s.id_vendedores, s.data_venda
FROM silver_sales s
WHERE s.id_vendedores IS NULL OR NOT EXISTS (SELECT 1 FROM silver_sellers p WHERE p.id_vendedores = s.id_vendedores)
