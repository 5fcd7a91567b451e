"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and a
ready-made job ``(spark, root) -> DataFrame`` that applies it to the tables in a
folder.  Nothing outside this package imports it.
"""
