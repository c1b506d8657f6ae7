SELECT r.nome, r.valor_maximo_real, m.valor_maximo AS valor_reportado,
       CAST(abs(r.valor_maximo_real - m.valor_maximo) AS DECIMAL(15, 2)) AS diferenca_absoluta
FROM (
    SELECT v.nome, max(s.valor_pago) AS valor_maximo_real
    FROM silver_vehicles v LEFT JOIN silver_sales s ON s.id_veiculos = v.id_veiculos
    GROUP BY v.nome
) AS r
LEFT JOIN veiculos_mais_caros m ON r.nome = m.nome_veiculo
WHERE m.nome_veiculo IS NULL OR abs(r.valor_maximo_real - m.valor_maximo) > 0.01
