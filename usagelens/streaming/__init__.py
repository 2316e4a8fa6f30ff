"""Structured Streaming jobs over the arriving log and form submissions."""
