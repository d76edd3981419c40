"""Preparation of language-model training data: cleaning, deduplication, mixing, formatting and scoring."""
