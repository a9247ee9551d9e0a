"""Operators that prepare text, conversations and vectors as language-model training data."""
