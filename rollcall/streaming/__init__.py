"""Incremental activity counts over arriving export files."""
