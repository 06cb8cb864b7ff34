"""Operators that prepare training text for language models.

Each module holds one operator with its own general interface; ``jobs`` runs
them over the corpus tables. Nothing else in the library imports this package.
"""
