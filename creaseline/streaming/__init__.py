"""Structured Streaming jobs that apply the batch logic to incoming files and resume from checkpoints."""
