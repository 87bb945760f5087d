"""Operators for preparing language-model training data: deduplication, filtering, privacy, mixing, chat."""
