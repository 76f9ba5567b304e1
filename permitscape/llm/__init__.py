"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator returns one output row per input row, including duplicates
and rows with null ids, and adds its results as new columns. A result column replaces all input
columns with the same name, and all other columns pass through. Null text is treated as an empty
string, and an empty input produces an empty output.
"""
