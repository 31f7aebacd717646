"""Operators that turn a text corpus into training data. Not used by the rest of the library."""
