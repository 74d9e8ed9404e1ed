"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each module has a matching ``*_sql`` module with reference implementations in plain DuckDB SQL. These
serve as a readable specification of each query, and the tests compare the results of the two.
"""
