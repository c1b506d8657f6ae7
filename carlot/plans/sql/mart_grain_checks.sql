SELECT mart, count(*) AS tuplas_repetidas, sum(n) AS linhas_envolvidas FROM (
    SELECT 'mart_sales_by_seller' AS mart, count(*) AS n FROM mart_sales_by_seller
    GROUP BY ano_mes, id_vendedores HAVING count(*) > 1
    UNION ALL
    SELECT 'mart_sales_by_dealership', count(*) FROM mart_sales_by_dealership
    GROUP BY ano_mes, id_concessionarias HAVING count(*) > 1
    UNION ALL
    SELECT 'mart_sales_by_region', count(*) FROM mart_sales_by_region
    GROUP BY ano_mes, regiao HAVING count(*) > 1
    UNION ALL
    SELECT 'mart_discount_by_seller', count(*) FROM mart_discount_by_seller
    GROUP BY ano_mes, id_vendedores, segmento_veiculo HAVING count(*) > 1
    UNION ALL
    SELECT 'mart_product_mix', count(*) FROM mart_product_mix
    GROUP BY ano_mes, segmento_veiculo, tipo_padronizado HAVING count(*) > 1
    UNION ALL
    SELECT 'mart_monthly_summary', count(*) FROM mart_monthly_summary
    GROUP BY ano_mes HAVING count(*) > 1
) AS repeated
GROUP BY mart
