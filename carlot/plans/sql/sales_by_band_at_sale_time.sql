SELECT f.ano_mes_venda AS ano_mes, f.segmento_veiculo AS segmento_atual,
       h.segmento AS segmento_na_venda, count(*) AS quantidade_vendas,
       CAST(sum(f.valor_pago) AS DECIMAL(20, 2)) AS receita_total
FROM fact_sales f
LEFT JOIN (
    SELECT segmento, valor_minimo, valor_maximo, valid_from,
           lead(valid_from) OVER (PARTITION BY segmento ORDER BY valid_from) AS valid_to
    FROM (
        SELECT segmento, valor_minimo, valor_maximo, _loaded_at AS valid_from,
               row_number() OVER w AS seq,
               lag(valor_minimo) OVER w AS prev_min, lag(valor_maximo) OVER w AS prev_max
        FROM (SELECT DISTINCT ON (segmento, _loaded_at) * FROM segmentos_veiculos)
        WINDOW w AS (PARTITION BY segmento ORDER BY _loaded_at)
    ) AS landed
    WHERE seq = 1 OR valor_minimo IS DISTINCT FROM prev_min
       OR valor_maximo IS DISTINCT FROM prev_max
) AS h
    ON f.data_venda >= h.valid_from AND (h.valid_to IS NULL OR f.data_venda < h.valid_to)
   AND f.valor_tabela >= h.valor_minimo
   AND (h.valor_maximo IS NULL OR f.valor_tabela <= h.valor_maximo)
GROUP BY f.ano_mes_venda, f.segmento_veiculo, h.segmento
