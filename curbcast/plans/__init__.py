"""Spark jobs that read a study's inputs, apply operators and models, and write the outputs.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. ``study`` overrides the
file names, periods and settings. Jobs that write output also accept ``out_dir``, which defaults
to a new directory in the cluster's shared storage.
"""
