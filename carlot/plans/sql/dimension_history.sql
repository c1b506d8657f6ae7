, landed AS (
    SELECT tipo, CASE tipo WHEN 'cliente' THEN id_clientes WHEN 'vendedor' THEN id_vendedores END AS id,
           nullif(trim(regexp_replace(nome, '[ \t\n\x0B\f\r]+', ' ', 'g')), '') AS nome, id_concessionarias, _loaded_at,
           data_atualizacao AS u, greatest(coalesce(data_inclusao, TIMESTAMP '1900-01-01'),
                                           coalesce(data_atualizacao, TIMESTAMP '1900-01-01')) AS m
    FROM cadastros_extratos),
states AS (
    SELECT e.tipo, e.id, e.moment, r.nome, r.id_concessionarias
    FROM (SELECT DISTINCT tipo, id, _loaded_at AS moment FROM landed WHERE id IS NOT NULL) e
    JOIN landed r ON r.tipo = e.tipo AND r.id = e.id AND r._loaded_at <= e.moment
    QUALIFY row_number() OVER (PARTITION BY e.tipo, e.id, e.moment ORDER BY r.m DESC, r.u DESC NULLS LAST,
                               r.nome NULLS LAST, r.id_concessionarias NULLS LAST) = 1),
changed AS (
    SELECT * FROM states
    WINDOW k AS (PARTITION BY tipo, id ORDER BY moment)
    QUALIFY row_number() OVER k = 1 OR nome IS DISTINCT FROM lag(nome) OVER k
            OR id_concessionarias IS DISTINCT FROM lag(id_concessionarias) OVER k)
SELECT tipo, id, nome, id_concessionarias, moment AS valid_from,
       lead(moment) OVER (PARTITION BY tipo, id ORDER BY moment) AS valid_to
FROM changed
