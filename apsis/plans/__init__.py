"""Jobs: each takes a session and the folder holding the landed tables."""
