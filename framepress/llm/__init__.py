"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to a folder of corpus tables.
"""
