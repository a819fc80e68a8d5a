"""Structured Streaming jobs: the listings clean-up and the daily sales totals."""
