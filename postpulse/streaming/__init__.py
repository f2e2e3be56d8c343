"""Structured Streaming jobs over arriving archives, with durable checkpoints and idempotent publishing."""
