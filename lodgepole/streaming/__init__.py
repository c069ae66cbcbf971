"""Structured Streaming versions of the calendar load and the listings cleaning."""
