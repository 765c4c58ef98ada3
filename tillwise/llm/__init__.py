"""Operators that turn a document corpus into training data for language models.

One module per operator.  ``queries`` applies them to the tables of a folder.
"""
