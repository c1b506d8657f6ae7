SELECT * FROM mart_sales_by_dealership
