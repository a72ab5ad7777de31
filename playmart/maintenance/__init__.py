"""Incremental maintenance of fact and dimension tables."""
