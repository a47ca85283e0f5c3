"""Structured Streaming into tables, with one validated load per micro-batch."""
