SELECT ano_mes_venda AS ano_mes, count(*) AS quantidade_vendas,
       CAST(sum(valor_pago) AS DECIMAL(20, 2)) AS receita_total
FROM silver_sales GROUP BY ano_mes_venda
