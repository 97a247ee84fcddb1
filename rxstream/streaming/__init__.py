"""Structured Streaming runs of the jobs: checkpoints, micro-batch sinks, retries."""
