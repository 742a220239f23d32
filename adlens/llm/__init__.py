"""Operators that prepare language-model training data: near-duplicate search, filtering, packing, encoding."""
