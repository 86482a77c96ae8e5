"""Operators that prepare web-scale text for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames, and a thin query
of ``(spark, folder)`` that applies it to the tables under the folder. Nothing outside this
subpackage depends on it.
"""
