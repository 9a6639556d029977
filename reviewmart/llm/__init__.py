"""Operators that prepare text, web pages and embeddings as training data for language models.

Nothing else in the library imports this subpackage. Unless documented otherwise, operators preserve
their input columns, and an added column replaces any existing column of the same name.
"""
