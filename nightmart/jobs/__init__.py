"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains an extract. Reports, models and the RAW and CORE audits also accept the root
of a live warehouse. Jobs that write tables use a new warehouse under ``spark.checkpoint.dir``,
so they can run at any time without affecting a live one.
"""
