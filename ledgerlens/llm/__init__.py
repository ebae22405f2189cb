"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain functions from DataFrames to
DataFrames, and a short function of ``(spark, data_dir)`` that applies it to
the tables of a folder.  Nothing outside this package imports it.
"""
