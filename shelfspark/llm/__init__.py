"""Operators that turn web pages and documents into training data for language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. Other columns never affect the result,
and null text is treated as empty. The rest of the library does not depend on this package.
"""
