"""Operators for preparing text corpora: extraction, filters, deduplication, tokens, packing."""
