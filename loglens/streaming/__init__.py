"""Structured Streaming jobs that keep a store up to date without dropping late-arriving rows."""
