"""Operators that turn a raw text corpus into training data: filtering, deduplication, search and encoding.

Nothing else in the library depends on this subpackage.
"""
