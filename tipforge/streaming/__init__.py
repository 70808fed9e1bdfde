"""Structured Streaming jobs that reuse the batch operators and resume from checkpoints."""
