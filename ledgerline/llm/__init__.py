"""Operators for preparing language-model training data from text, page and vector tables."""
