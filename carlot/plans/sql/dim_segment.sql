SELECT * FROM dim_segment
