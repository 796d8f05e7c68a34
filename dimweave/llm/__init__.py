"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame, and
a ``*_job(spark, data_dir)`` that applies it to the tables of a data folder.
Operators read only the columns they name, so further columns never matter.
"""
