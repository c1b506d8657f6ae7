SELECT md5(segmento || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS snapshot_id,
       segmento, valor_minimo, valor_maximo, ordem_segmento, descricao, valid_from,
       lead(valid_from) OVER (PARTITION BY segmento ORDER BY valid_from) AS valid_to
FROM (
    SELECT segmento, valor_minimo, valor_maximo, ordem_segmento, descricao,
           _loaded_at AS valid_from,
           row_number() OVER w AS seq,
           lag(valor_minimo) OVER w AS prev_min, lag(valor_maximo) OVER w AS prev_max
    FROM (SELECT DISTINCT ON (segmento, _loaded_at) * FROM segmentos_veiculos)
    WINDOW w AS (PARTITION BY segmento ORDER BY _loaded_at)
) AS landed
WHERE seq = 1 OR valor_minimo IS DISTINCT FROM prev_min OR valor_maximo IS DISTINCT FROM prev_max
