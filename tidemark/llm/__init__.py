"""Operators that prepare documents, pages and vectors for model training."""
