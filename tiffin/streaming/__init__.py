"""Structured Streaming jobs: landing orders and processing the order status
event stream.  Every query checkpoints its progress, so a stopped query
restarted on the same folder resumes without loss or repeats."""
