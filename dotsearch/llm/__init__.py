"""Operators that turn crawled documents into language-model training data.

Nothing else in the library imports this subpackage.  Each module holds one
operator on DataFrames of your own; ``queries`` applies them to whole tables of
a folder.
"""
