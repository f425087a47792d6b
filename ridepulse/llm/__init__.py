"""Corpus operators: clean, deduplicate, mix and pack documents for language-model training."""
