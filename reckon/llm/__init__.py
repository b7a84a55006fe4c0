"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames, and a
job of ``(spark, root)`` that applies it to the tables under ``root``. Operators
accept null values in any column, empty and very long texts, repeated rows, empty
tables and extra columns; their docstrings state the result of each case.
"""
