"""Playmart: a song-play warehouse built from Spark DataFrame jobs."""

__version__ = "0.1.0"
