SELECT * FROM mart_product_mix
