SELECT id_vendas, sum(n) AS linhas, count(*) AS versoes, count(DISTINCT _loaded_at) AS extracoes
FROM (
    SELECT id_vendas, id_veiculos, id_concessionarias, id_vendedores, id_clientes, valor_pago,
           data_venda, data_inclusao, data_atualizacao, _loaded_at, count(*) AS n
    FROM vendas WHERE id_vendas IS NOT NULL
    GROUP BY ALL
) AS versions
GROUP BY id_vendas
HAVING sum(n) > 1
