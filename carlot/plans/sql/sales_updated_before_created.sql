SELECT id_vendas, data_inclusao, data_atualizacao,
       date_diff('microsecond', data_atualizacao, data_inclusao) // 1000000 AS atraso_segundos
FROM silver_sales
WHERE data_atualizacao < data_inclusao
