"""Corpus preparation for language-model training.

Each module holds one operator over DataFrames and, where a plain report
over the usual tables is useful, a ``(spark, tables_dir)`` function that
applies it to a whole table.
"""
