"""Column builders for parsing and converting film data, built from Spark SQL functions."""
