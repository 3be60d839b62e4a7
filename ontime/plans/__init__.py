"""Batch jobs and reports.

Each module contains DataFrame transformations and their named queries: functions of
``(spark, data_dir)`` that apply the transformations to a directory of input tables. Named queries that
write output take a ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
