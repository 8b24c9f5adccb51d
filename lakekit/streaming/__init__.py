"""Structured Streaming queries that update lake tables, applying each micro-batch exactly once."""
