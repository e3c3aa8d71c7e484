"""Structured Streaming jobs that keep the facts and roll-ups current."""
