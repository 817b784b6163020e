"""Operators that prepare text, vector and web-page corpora for training language models."""
