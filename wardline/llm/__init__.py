"""Preparation of text corpora for language models.

Each module holds one operator that works on Spark DataFrames, and a function
of ``(spark, tables_dir)`` that applies it to a whole table. Nothing outside
this package imports it.
"""
