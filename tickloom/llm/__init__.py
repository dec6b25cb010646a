"""Operators that turn a text corpus into training data for language models.

They take DataFrames with a `text` column, plus `doc_id` where a document identifier is needed.
Other columns pass through, but any that share a name with an output column are overwritten.
Nothing else in the library depends on this package.
"""
