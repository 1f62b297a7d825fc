"""Whole jobs: each reads the tables of a folder and returns its result as a DataFrame.

Every job takes ``(spark, tables_dir)``. Reference SQL, where a job's result
can be stated in plain SQL over the same tables, sits beside the job as a
constant named for what it computes; the tests compare the two.
"""
