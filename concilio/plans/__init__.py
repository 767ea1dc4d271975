"""Spark jobs, organized as one package per business domain.

In each package the modules take and return DataFrames, and ``queries`` binds them to a directory of input
tables: every function there takes ``(spark, data_dir)``, plus ``out_dir`` if it writes output.
"""
