"""Preparation of language-model training data: scoring, filtering, deduplication, encoding.

Each module holds one operator over DataFrames with its own general interface;
``queries`` applies them to a folder of tables. Nothing else in the library
imports this subpackage.
"""
