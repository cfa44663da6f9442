"""Corpus preparation for language-model training: cleaning, dedup, mixing and token files."""
