SELECT s.ano_mes_venda AS ano_mes, s.id_vendedores, any_value(e.nome) AS vendedor, s.id_concessionarias,
       any_value(d.concessionaria) AS concessionaria, count(*) AS quantidade_vendas,
       coalesce(sum(v.valor - s.valor_pago) FILTER (v.valor > s.valor_pago), 0) AS desconto_concedido,
       sum(s.valor_pago) AS base_comissao
FROM silver_sales s LEFT JOIN silver_vehicles v USING (id_veiculos)
LEFT JOIN silver_sellers e ON e.id_vendedores = s.id_vendedores
LEFT JOIN silver_dealerships d ON d.id_concessionarias = s.id_concessionarias
GROUP BY s.ano_mes_venda, s.id_vendedores, s.id_concessionarias
