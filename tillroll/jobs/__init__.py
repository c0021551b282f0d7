"""Runnable jobs. Each takes a SparkSession and an input data directory, and returns its result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

In all jobs, duplicate rows count once, revenue is quantity times the price charged and exact to
the cent, sums ignore nulls, and "the latest sale" is the latest order date of any line.
"""
