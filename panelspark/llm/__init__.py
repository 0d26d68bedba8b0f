"""Preparing text corpora for model training.

Each module holds one operator on DataFrames of documents, pages, chat
records or vectors.  Nothing else in the library imports this package.
"""
