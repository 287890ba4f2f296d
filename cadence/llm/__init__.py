"""Operators that turn raw web and chat text into language-model training data.

Each module holds one operator: a general function on DataFrames and a job of
``(spark, source_dir)`` that applies it to a whole table.
"""
