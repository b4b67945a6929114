"""Operators that prepare text corpora for model training: filters, dedup, mixing and search."""
