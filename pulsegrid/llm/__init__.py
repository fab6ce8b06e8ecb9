"""Operators for preparing training text: filters, deduplication, decontamination, scoring and mixing."""
