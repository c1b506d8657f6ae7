SELECT a.id_clientes, min(b.id_clientes) AS id_principal, a.cliente, a.id_concessionarias, count(*) AS cadastros
FROM silver_customers a JOIN silver_customers b
  ON a.id_concessionarias = b.id_concessionarias AND lower(a.cliente) = lower(b.cliente)
GROUP BY a.id_clientes, a.cliente, a.id_concessionarias HAVING count(*) > 1
