"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Every operator treats null text as empty and
returns no rows for empty input. Extra columns are ignored regardless of their names. Columns added by an operator
replace any input columns with the same names.
"""
