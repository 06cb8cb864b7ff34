"""Jobs over the raw tables: call graph, social graph and the migration extract.

Every job takes the SparkSession and the folder holding the raw Parquet
tables, reads them with declared schemas, and returns a DataFrame.
"""
