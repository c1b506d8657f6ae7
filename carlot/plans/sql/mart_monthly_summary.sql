SELECT * FROM mart_monthly_summary
