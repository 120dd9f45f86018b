"""Structured Streaming: decode pay requests, route dead letters, score with a saved model."""
