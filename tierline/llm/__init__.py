"""Operators that prepare text corpora for language-model training.

Each module holds one operator (a function of DataFrames) and the job that applies it to
a folder of tables.  Nothing outside this package imports it.
"""
