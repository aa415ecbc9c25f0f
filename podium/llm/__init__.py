"""Operators that turn crawled pages and documents into training text."""
