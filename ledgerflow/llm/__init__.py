"""Preparation of text corpora for language models, one operator per module."""
