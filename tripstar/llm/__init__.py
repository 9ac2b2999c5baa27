"""Operators that prepare web-scale text as language-model training data."""
