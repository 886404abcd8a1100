"""Filtering, deduplicating, scoring and tokenizing text corpora for language-model training.

Every operator returns one row per input row, with the input columns followed by the result columns. An
input column with the same name as a result column is replaced; all others pass through regardless of name.
"""
