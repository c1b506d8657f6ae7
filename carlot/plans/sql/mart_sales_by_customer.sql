SELECT a.ano_mes, a.id_clientes, c.cliente, c.concessionaria AS concessionaria_origem,
       a.quantidade_vendas, CAST(a.receita_total AS DECIMAL(20, 2)) AS receita_total,
       CAST(a.receita_total AS DOUBLE) / CAST(a.quantidade_vendas AS DOUBLE) AS ticket_medio,
       a.vendedores_distintos,
       CAST(a.receita_total AS DOUBLE)
           / nullif(CAST(sum(a.receita_total) OVER (PARTITION BY a.ano_mes) AS DOUBLE), 0)
           AS participacao_receita,
       CAST(rank() OVER (PARTITION BY a.ano_mes ORDER BY a.receita_total DESC NULLS FIRST)
            AS BIGINT) AS ranking_cliente,
       CAST(a.receita_total - lag(a.receita_total) OVER w AS DOUBLE)
           / nullif(CAST(lag(a.receita_total) OVER w AS DOUBLE), 0) AS crescimento_mensal
FROM (
    SELECT ano_mes_venda AS ano_mes, id_clientes, count(*) AS quantidade_vendas,
           sum(valor_pago) AS receita_total, count(DISTINCT id_vendedores) AS vendedores_distintos
    FROM fact_sales GROUP BY ano_mes_venda, id_clientes
) AS a
LEFT JOIN dim_customer c ON a.id_clientes = c.id_clientes
WINDOW w AS (PARTITION BY a.id_clientes ORDER BY a.ano_mes ASC NULLS LAST)
