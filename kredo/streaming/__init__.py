"""Structured Streaming jobs over payment deliveries."""
