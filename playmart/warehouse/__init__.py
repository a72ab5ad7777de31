"""Table definitions and the sink that writes tables in their declared layout."""
