SELECT coalesce(r.id_clientes, c.id_clientes) AS id_clientes,
       CAST(r.total_real AS DECIMAL(20, 2)) AS total_real, c.total AS total_reportado,
       CAST(abs(coalesce(r.total_real, 0) - coalesce(c.total, 0)) AS DECIMAL(21, 2))
           AS diferenca_absoluta
FROM (SELECT id_clientes, sum(valor_pago) AS total_real FROM silver_sales GROUP BY id_clientes) r
FULL OUTER JOIN costumer c ON r.id_clientes = c.id_clientes
WHERE abs(coalesce(r.total_real, 0) - coalesce(c.total, 0)) > 0.01
