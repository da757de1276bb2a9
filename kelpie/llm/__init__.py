"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface, and a function of
``(spark, folder)`` that applies it to a whole stored table.
"""
