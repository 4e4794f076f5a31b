"""Operators for preparing language-model training data with Spark: vector
search, web archives, language and quality classifiers, language-model
scores, tokenization, near-duplicate removal and sequence packing.

The rest of barlab does not import this subpackage.
"""
