"""Structured Streaming: change capture of the landed feeds and a live trend."""
