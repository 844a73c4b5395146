"""Jobs: each takes a Spark session and a folder of tables and returns the result DataFrame."""
