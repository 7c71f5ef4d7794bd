"""Preparing text corpora for language-model training: archives, filters, deduplication, mixing, token files."""
