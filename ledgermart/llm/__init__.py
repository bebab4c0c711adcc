"""Operators that turn a text corpus into training data for language models. The warehouse does not depend on them."""
