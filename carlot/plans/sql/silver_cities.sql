SELECT * FROM silver_cities
