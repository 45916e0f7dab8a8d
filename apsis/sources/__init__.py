"""Readers for landed tables, the feed and the topic."""
