"""Preparation of training text for language models: cleaning, deduplication, scoring, tokens."""
