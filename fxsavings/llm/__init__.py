"""Preparation of text corpora for training language models.

Each module holds one operation on DataFrames.  Functions that take
``(spark, tables_dir)`` run it over the tables of a folder; the others take
and return DataFrames.  Nothing outside this package imports it.
"""
