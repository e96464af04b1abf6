"""Runnable jobs that wire sources and operators together.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed tables, and returns a
DataFrame. Jobs that write output also take ``output_dir``. Reuse the same directory to resume or
update that output; if it is omitted, the job starts from scratch under ``spark.checkpoint.dir``.
"""
