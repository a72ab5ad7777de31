"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns and

* treats null text as an empty string, and processes every document without truncation;
* preserves null and duplicate ``doc_id`` values, so duplicate input rows produce duplicate results;
* ignores all other columns regardless of name, or passes them through unchanged if it is a filter;
* returns an empty result with the usual schema for empty input.
"""
