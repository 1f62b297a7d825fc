"""Operators for preparing text corpora: deduplication, filtering, mixing, tokenising, scoring and archiving."""
