SELECT * FROM silver_states
