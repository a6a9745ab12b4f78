"""Structured Streaming jobs over the event topic and over landed feed files."""
