, dated AS (
    SELECT *, CAST(ano_mes_venda || '-01' AS DATE) AS mes FROM silver_sales WHERE ano_mes_venda IS NOT NULL),
cells AS (
    SELECT m.mes, d.id_concessionarias AS id
    FROM (SELECT DISTINCT mes FROM dated) m
    JOIN (SELECT id_concessionarias, min(mes) AS first FROM dated GROUP BY 1) d ON m.mes >= d.first),
rolled AS (
    SELECT c.mes, c.id, count(*) FILTER (s.mes > c.mes - INTERVAL 12 MONTH) AS n,
           sum(s.valor_pago) FILTER (s.mes > c.mes - INTERVAL 12 MONTH) AS r,
           count(DISTINCT s.id_clientes) FILTER (s.mes > c.mes - INTERVAL 12 MONTH) AS k,
           sum(s.valor_pago) FILTER (s.mes <= c.mes - INTERVAL 12 MONTH) AS r0
    FROM cells c JOIN dated s ON s.id_concessionarias IS NOT DISTINCT FROM c.id AND s.mes <= c.mes
    AND s.mes > c.mes - INTERVAL 24 MONTH
    GROUP BY 1, 2)
SELECT strftime(c.mes, '%Y-%m') AS ano_mes, c.id AS id_concessionarias, d.concessionaria, coalesce(n, 0) AS quantidade_12m,
       r AS receita_12m, coalesce(k, 0) AS clientes_12m, r0 AS receita_12m_anterior,
       CASE WHEN c.mes - INTERVAL 23 MONTH >= (SELECT min(mes) FROM dated) AND r0 <> 0
            THEN (r - r0)::DOUBLE / r0::DOUBLE END AS crescimento_anual
FROM cells c LEFT JOIN rolled o ON o.mes = c.mes AND o.id IS NOT DISTINCT FROM c.id
LEFT JOIN silver_dealerships d ON d.id_concessionarias = c.id
