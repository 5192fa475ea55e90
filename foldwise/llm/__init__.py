"""Operators that turn a raw document corpus into language-model training data.

Every operator takes a DataFrame with an id and a text column (names are arguments), ignores other
columns, and returns one row per input row unless its docstring says otherwise. A null text counts
as empty.
"""
