"""Readers of staged tables and landed feeds, and the table writers."""
