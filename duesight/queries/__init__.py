"""Predefined queries. Each takes a SparkSession and the input data, and returns a DataFrame.

The input is a directory of Parquet tables or any ``Sources``. Queries scoped to one bank and period
also take a ``ReportRequest``. The ``sql`` directory contains the reference SQL for each query.
"""
