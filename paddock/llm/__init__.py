"""Operators that prepare text, vector and page corpora for language-model training."""
