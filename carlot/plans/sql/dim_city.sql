SELECT * FROM dim_city
