"""Operators for preparing large text corpora: filtering, deduplication, mixing and packing."""
