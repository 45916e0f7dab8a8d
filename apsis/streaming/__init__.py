"""Structured Streaming jobs over the topic and the feed landing folder."""
