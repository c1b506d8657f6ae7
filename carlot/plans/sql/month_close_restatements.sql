, months AS (
    SELECT DISTINCT strftime(data_venda, '%Y-%m') AS ano_mes, date_trunc('month', data_venda) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS closing
    FROM vendas WHERE data_venda IS NOT NULL),
closed AS (
    SELECT k.ano_mes, v.id_vendas, strftime(v.data_venda, '%Y-%m') AS m, coalesce(CAST(v.valor_pago AS DECIMAL(10, 2)), 0) AS pago
    FROM months k JOIN vendas v ON v._loaded_at < k.closing AND v.id_vendas IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k.ano_mes, v.id_vendas ORDER BY
        greatest(coalesce(v.data_inclusao, TIMESTAMP '1900-01-01'), coalesce(v.data_atualizacao, TIMESTAMP '1900-01-01')) DESC,
        v.data_atualizacao DESC NULLS LAST, v.id_veiculos NULLS LAST, v.id_vendedores NULLS LAST,
        CAST(v.valor_pago AS DECIMAL(10, 2)) NULLS LAST, v.id_concessionarias NULLS LAST, v.id_clientes NULLS LAST,
        v.data_venda NULLS LAST) = 1),
pairs AS (
    SELECT coalesce(c.ano_mes, s.ano_mes_venda) AS ano_mes, c.id_vendas IS NOT NULL AS known, c.m IS NOT DISTINCT FROM c.ano_mes AND c.m IS NOT NULL AS was_in,
           s.id_vendas IS NOT NULL AS is_in, c.pago AS before, coalesce(s.valor_pago, 0) AS now
    FROM closed c FULL JOIN (SELECT * FROM silver_sales WHERE ano_mes_venda IS NOT NULL) s
      ON s.id_vendas = c.id_vendas AND s.ano_mes_venda = c.ano_mes)
SELECT ano_mes, coalesce(sum(before) FILTER (was_in), 0) AS receita_fechamento,
       coalesce(sum(now) FILTER (is_in AND NOT known), 0) AS valor_incluido,
       coalesce(sum(now) FILTER (is_in AND known AND NOT was_in), 0) AS valor_entrada,
       coalesce(sum(before) FILTER (was_in AND NOT is_in), 0) AS valor_saida,
       coalesce(sum(now - before) FILTER (was_in AND is_in), 0) AS valor_corrigido,
       coalesce(sum(now) FILTER (is_in), 0) AS receita_atual
FROM pairs WHERE was_in OR is_in GROUP BY ano_mes
