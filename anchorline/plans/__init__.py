"""Predefined queries over a directory of tables, each a function of `(spark, data_dir)`.

The directory contains `<name>.parquet` for each table in `sources.tables.TABLE_SCHEMAS`. Plans that
write output use a new directory under `spark.checkpoint.dir`; call the underlying job to choose the
output path. Where a plan can be expressed in SQL, its reference query is defined next to it.
"""
