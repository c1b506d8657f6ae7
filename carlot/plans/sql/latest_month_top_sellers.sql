SELECT m.ano_mes, m.vendedor, m.estado, m.receita_total, m.ranking_vendedor
FROM mart_sales_by_seller m
WHERE m.ano_mes = (SELECT max(ano_mes) FROM mart_sales_by_seller) AND m.ranking_vendedor <= 3
ORDER BY m.ranking_vendedor, m.id_vendedores NULLS LAST
