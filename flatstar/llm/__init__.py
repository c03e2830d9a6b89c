"""Operators that prepare text for training language models: fingerprints,
filters, deduplication, mixing, packing and sharding of a documents table.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a folder. Nothing else in the library depends on this package.
"""
