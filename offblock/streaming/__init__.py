"""Structured Streaming jobs that incrementally update lake tables and resume from checkpoints."""
