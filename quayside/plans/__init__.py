"""Batch jobs.

Each job takes a SparkSession and an input directory, or a list of directories to try in order, and
returns its main result. Jobs that also write output accept an ``output_dir``, which defaults to a
new directory under the cluster's shared checkpoint directory. Each ``*_sql`` module reproduces the
matching job module's results in DuckDB SQL, which the tests use as an independent reference.
"""
