SELECT s.id_vendas, s.id_concessionarias, s.data_venda
FROM silver_sales s
WHERE s.id_concessionarias IS NULL OR NOT EXISTS (SELECT 1 FROM silver_dealerships p WHERE p.id_concessionarias = s.id_concessionarias)
