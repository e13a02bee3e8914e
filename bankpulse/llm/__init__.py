"""Preparing text, pages and vectors for language-model training: extraction, filtering, de-duplication, mixing, packing."""
