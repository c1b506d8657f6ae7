, arrived AS (
    SELECT v.* EXCLUDE (valor_pago), CAST(valor_pago AS DECIMAL(10, 2)) AS valor_pago,
           greatest(coalesce(data_inclusao, TIMESTAMP '1900-01-01'), coalesce(data_atualizacao, TIMESTAMP '1900-01-01')) AS m
    FROM vendas v WHERE id_vendas IS NOT NULL),
states AS (
    SELECT e.moment, r.*, (r.id_veiculos, r.id_concessionarias, r.id_vendedores, r.id_clientes, r.valor_pago, r.data_venda) AS stand
    FROM (SELECT DISTINCT id_vendas AS id, _loaded_at AS moment FROM arrived) e
    JOIN arrived r ON r.id_vendas = e.id AND r._loaded_at <= e.moment
    QUALIFY row_number() OVER (PARTITION BY e.id, e.moment ORDER BY r.m DESC, r.data_atualizacao DESC NULLS LAST,
        r.id_veiculos NULLS LAST, r.id_vendedores NULLS LAST, r.valor_pago NULLS LAST, r.id_concessionarias NULLS LAST,
        r.id_clientes NULLS LAST, r.data_venda NULLS LAST) = 1),
changed AS (
    SELECT * FROM states WINDOW k AS (PARTITION BY id_vendas ORDER BY moment)
    QUALIFY row_number() OVER k = 1 OR stand IS DISTINCT FROM lag(stand) OVER k)
SELECT id_vendas, id_veiculos, id_concessionarias, id_vendedores, id_clientes, valor_pago, data_venda,
       strftime(data_venda, '%Y-%m') AS ano_mes_venda, moment AS valid_from,
       lead(moment) OVER (PARTITION BY id_vendas ORDER BY moment) AS valid_to
FROM changed
