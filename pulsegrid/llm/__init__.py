"""Operators for preparing text, page and embedding tables as training data."""
