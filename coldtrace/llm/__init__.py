"""Operators that clean, search and pack large text corpora for language-model training."""
