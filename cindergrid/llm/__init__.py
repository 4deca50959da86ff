"""Operators that turn raw web pages and documents into training data for language models.

Nothing else in the library depends on this package. All operators follow the same conventions: empty input
produces empty output, an added column overwrites any input column of the same name, and unrelated input columns
do not affect the result.
"""
