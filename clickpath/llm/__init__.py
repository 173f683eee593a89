"""Operators that turn a raw text crawl into language-model training data."""
