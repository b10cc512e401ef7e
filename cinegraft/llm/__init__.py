"""Operators for preparing text corpora at scale: mixing, quality, duplicates, scans, search and packing."""
