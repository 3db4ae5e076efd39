"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents, conversations or
pages; `jobs` applies them to a folder of tables.
"""
