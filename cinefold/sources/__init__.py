"""Readers and writers: the project's tables, the text rating feed, CSV exports and model folders."""
