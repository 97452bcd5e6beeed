"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and one job that
applies it to a whole input table.
"""
