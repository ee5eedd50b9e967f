"""Operators for preparing large text corpora: mixing, deduplication, scoring, tokenizing."""
