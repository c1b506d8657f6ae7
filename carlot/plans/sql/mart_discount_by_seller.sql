SELECT * FROM mart_discount_by_seller
