"""Metrics kept current from the logs read as streams (Structured Streaming)."""
