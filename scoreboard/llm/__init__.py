"""Operators that prepare a text corpus for language-model training.

Each module holds one operator. Operators take and return DataFrames; the functions that take
``(spark, base_dir)`` apply them to ``documents.parquet`` in that folder.
"""
