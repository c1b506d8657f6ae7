SELECT 'estados' AS tabela, count(*) AS linhas FROM estados
UNION ALL SELECT 'cidades', count(*) FROM cidades
UNION ALL SELECT 'concessionarias', count(*) FROM concessionarias
UNION ALL SELECT 'clientes', count(*) FROM clientes
UNION ALL SELECT 'vendedores', count(*) FROM vendedores
UNION ALL SELECT 'veiculos', count(*) FROM veiculos
UNION ALL SELECT 'vendas', count(*) FROM vendas
UNION ALL SELECT 'costumer', count(*) FROM costumer
UNION ALL SELECT 'veiculos_mais_caros', count(*) FROM veiculos_mais_caros
