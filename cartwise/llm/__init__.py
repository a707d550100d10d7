"""Operators of a training-data pipeline: filtering, deduplication, scoring, tokenizing and packing of text."""
