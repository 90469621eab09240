"""Operators for preparing language-model training data.

Each module holds one operator as a function over DataFrames.  Unless a module says otherwise, a
null text counts as an empty one, words are runs of bytes other than ASCII white space, and columns
that an operator does not use are neither read nor disturbed.
"""
