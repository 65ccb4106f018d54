"""Operators that turn a raw text corpus into training data for language models.

Nothing else in Tablewright imports this package, and it is the only one that needs the ``llm``
extra.
"""
