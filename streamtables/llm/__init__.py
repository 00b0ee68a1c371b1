"""Operators that prepare training text for language models.

Each module holds one operator with its own general interface; the functions
ending in ``_job`` apply it to the tables of a folder with production settings.
"""
