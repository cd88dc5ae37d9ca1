"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``queries``
holds the thin reports over a folder of tables. Nothing else in the library
imports this subpackage.
"""
