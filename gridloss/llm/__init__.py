"""Operators that prepare documents, web pages and embeddings as training data."""
