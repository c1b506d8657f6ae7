SELECT s.id_vendas, s.id_clientes, s.data_venda
FROM silver_sales s
WHERE s.id_clientes IS NULL OR NOT EXISTS (SELECT 1 FROM silver_customers p WHERE p.id_clientes = s.id_clientes)
