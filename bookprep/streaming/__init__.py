"""Structured Streaming over the delivered booking feed."""
