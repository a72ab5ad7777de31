"""Readers for typed input tables and raw JSON source files."""
