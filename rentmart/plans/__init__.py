"""The warehouse's batch jobs and queries.

Each is a function of DataFrames or tables. A matching ``run_<name>(spark, data_dir)`` entry point
applies it to a directory of input tables, using a temporary warehouse for any writes.
"""
