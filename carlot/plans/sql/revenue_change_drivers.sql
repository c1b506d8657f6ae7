, monthly AS (
    SELECT s.ano_mes_venda AS ano_mes, d.regiao, count(*) AS n, sum(v.valor) AS l, sum(s.valor_pago) AS p
    FROM silver_sales s JOIN silver_vehicles v ON v.id_veiculos = s.id_veiculos AND v.valor > 0
    LEFT JOIN dim_dealership d ON d.id_concessionarias = s.id_concessionarias
    WHERE s.ano_mes_venda IS NOT NULL AND s.valor_pago IS NOT NULL GROUP BY ALL),
paired AS (
    SELECT *, lag(n) OVER k AS n0, lag(l) OVER k AS l0, lag(p) OVER k AS p0
    FROM monthly WINDOW k AS (PARTITION BY regiao ORDER BY ano_mes))
SELECT ano_mes, regiao, n AS quantidade_vendas, p AS receita_total, p - p0 AS variacao_receita,
       (n - n0) * p0::DOUBLE / n0 AS efeito_volume,
       (l::DOUBLE - n * l0::DOUBLE / n0) * p0::DOUBLE / l0::DOUBLE AS efeito_preco,
       p::DOUBLE - l::DOUBLE * p0::DOUBLE / l0::DOUBLE AS efeito_desconto
FROM paired
