"""Readers for the stored tables and the delivered line-oriented files."""
