"""Operators that prepare text corpora for language-model training.

Each operator is a module here and works on any DataFrame of documents; ``queries`` applies them to the stored
``documents`` and ``pages`` tables.
"""
