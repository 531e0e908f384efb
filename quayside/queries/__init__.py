"""Built-in jobs over a folder of Parquet tables. Each job is a function that takes ``(spark, data_dir)``.

Jobs never modify the input folder: all writes go to a new store in the scratch folder. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL queries, which the tests use as a reference.
"""
