SELECT ano_mes_venda AS ano_mes,
       count(*) FILTER (WHERE NOT rejected) AS vendas_aceitas,
       CAST(coalesce(sum(valor_pago) FILTER (WHERE NOT rejected), 0) AS DECIMAL(20, 2)) AS receita_aceita,
       count(*) FILTER (WHERE rejected) AS vendas_rejeitadas,
       CAST(coalesce(sum(valor_pago) FILTER (WHERE rejected), 0) AS DECIMAL(20, 2)) AS receita_rejeitada
FROM (
    SELECT ano_mes_venda, valor_pago,
           valor_pago IS NULL OR data_venda IS NULL OR valor_pago <= 0
           OR NOT EXISTS (FROM silver_vehicles p WHERE p.id_veiculos = s.id_veiculos)
           OR NOT EXISTS (FROM silver_dealerships p WHERE p.id_concessionarias = s.id_concessionarias)
           OR NOT EXISTS (FROM silver_sellers p WHERE p.id_vendedores = s.id_vendedores)
           OR NOT EXISTS (FROM silver_customers p WHERE p.id_clientes = s.id_clientes)
           OR data_venda > (SELECT CAST(today + INTERVAL 1 DAY AS TIMESTAMP) FROM run_date)
           OR coalesce(data_atualizacao < data_inclusao, false) AS rejected
    FROM silver_sales s
) AS judged
GROUP BY ALL
