"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames, plus the thin job of ``(spark, folder)`` that
applies it to a whole table of the folder. Nothing outside this package imports it.
"""
