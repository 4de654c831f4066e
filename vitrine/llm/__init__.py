"""Operators that clean, filter and encode text for language-model training."""
