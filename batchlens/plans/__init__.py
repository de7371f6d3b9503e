"""Spark jobs, grouped by subject.

Each module defines DataFrame transformations, followed by queries of the form
``query(spark, table_dir)`` that apply them to the tables in ``table_dir``.
"""
