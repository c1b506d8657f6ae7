SELECT * FROM silver_dealerships
