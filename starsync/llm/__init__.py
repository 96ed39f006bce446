"""Preparing text corpora for language-model training: scoring, deduplication, mixing, packing and storage."""
