"""Operators that turn a raw text corpus into training data: extraction, filters, deduplication, token counts, packing."""
