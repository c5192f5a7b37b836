"""Preparing training text for language models: filters, near-duplicate joins, counts and mixing."""
