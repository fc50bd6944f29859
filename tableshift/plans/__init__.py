"""Batch jobs that migrate a database of clinical records.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is an export directory
or the output of an earlier job. Jobs that write output also take ``out_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""
