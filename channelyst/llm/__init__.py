"""Preparing text for language-model training: filters, deduplication, tokenizing and packing."""
