"""Text-corpus operators: cleaning, deduplicating, tokenizing and formatting training text.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to a folder of tables.  Nothing else in the library imports
this subpackage.
"""
