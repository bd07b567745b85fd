"""Operators that turn crawled pages, documents and conversations into training data."""
