"""Structured Streaming jobs that keep the intraday tables current."""
