"""Preparation of training text: extraction, filtering, near duplicates, tokens and scores."""
