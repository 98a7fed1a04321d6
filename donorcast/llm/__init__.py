"""Operators for preparing text corpora at scale: deduplication, scoring, mixing, packing."""
