"""Batch jobs, grouped by purpose.

Each module pairs pure transformations (DataFrames in, DataFrame out) with job functions that take
``(spark, input_dir)``, handle I/O, and return the result. Jobs that write output also take
``output_dir``; if it is omitted, they write to a new scratch folder, which is useful for trial runs.
"""
