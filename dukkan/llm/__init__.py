"""Preparation of language-model training data: cleaning, scoring, deduplication, mixing and packing."""
