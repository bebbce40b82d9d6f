"""End-to-end jobs: each binds operators to a folder of Parquet tables, ``job(spark, data_dir, **params)``."""
