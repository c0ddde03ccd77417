"""Jobs over the retail tables: each function takes a SparkSession and the
folder holding the tables and returns a lazy DataFrame."""
