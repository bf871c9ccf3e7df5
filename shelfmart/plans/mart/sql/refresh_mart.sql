SELECT * FROM mart_sizes
