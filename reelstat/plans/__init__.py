"""The analytical, quality and catalogue jobs.

Each job comes in two forms: a function of DataFrames that returns the result plan, and a
``run_*`` function of ``(spark, data_dir)`` that scans the tables in ``data_dir`` and
returns that plan (or, for jobs that write, the written output read back).
"""
