"""Structured Streaming jobs: the consumer's three queries, stateful variants and the paced producer."""
