SELECT f.ano_mes, f.receita_fato, m.receita_total AS receita_mart
FROM (SELECT ano_mes_venda AS ano_mes, CAST(sum(valor_pago) AS DECIMAL(20, 2)) AS receita_fato
      FROM fact_sales GROUP BY ano_mes_venda) f
JOIN mart_monthly_summary m ON f.ano_mes = m.ano_mes
WHERE abs(f.receita_fato - m.receita_total) > 0.01
