"""Operators that turn a corpus of documents and conversations into training data for language models."""
