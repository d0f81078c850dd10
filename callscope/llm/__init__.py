"""Preparing text for language-model training: deduplication, filtering, formatting and packing."""
