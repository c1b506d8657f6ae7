SELECT ano_mes, id_vendedores, segmento_veiculo, vendedor, concessionaria, quantidade_vendas,
       percentual_desconto_medio, q1 - 1.5 * (q3 - q1) AS limite_inferior, q3 + 1.5 * (q3 - q1) AS limite_superior,
       CASE WHEN percentual_desconto_medio > q3 THEN 'acima' ELSE 'abaixo' END AS situacao
FROM (SELECT *, quantile_cont(percentual_desconto_medio, 0.25) OVER peers AS q1,
             quantile_cont(percentual_desconto_medio, 0.75) OVER peers AS q3
      FROM mart_discount_by_seller WHERE percentual_desconto_medio IS NOT NULL
      WINDOW peers AS (PARTITION BY ano_mes, segmento_veiculo))
WHERE percentual_desconto_medio > q3 + 1.5 * (q3 - q1) + 1e-9 OR percentual_desconto_medio < q1 - 1.5 * (q3 - q1) - 1e-9
