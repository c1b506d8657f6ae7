SELECT * FROM dim_dealership
