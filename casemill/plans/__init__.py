"""Batch pipelines, with one package per layer.

Each package implements its logic as DataFrame-to-DataFrame transformations. Its `jobs` module binds
them to stored tables: every job takes a SparkSession and the input table directory, and returns
a DataFrame. Jobs that write output also take `out_dir`; if it is omitted, they write to a new directory
under the session's shared checkpoint directory.
"""
