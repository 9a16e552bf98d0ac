"""Preparation of training text for language models: deduplication,
classification, scoring, decontamination, formatting and packing.

Every operator is a function over DataFrames. Texts are read whole, a null text
counts as empty, and operators select the columns they need, so other columns of
the input may have any name.
"""
