"""Structured Streaming: the service, its building blocks and the individual streaming jobs."""
