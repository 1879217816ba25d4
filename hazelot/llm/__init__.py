"""Operators that turn web pages and documents into training data for language models.

All operators follow the same conventions. Null text is treated as empty, and texts are never truncated.
Empty input produces an empty result with the usual schema. Operators that add columns overwrite input
columns with the same names and pass all others through; no other column names are reserved.
"""
