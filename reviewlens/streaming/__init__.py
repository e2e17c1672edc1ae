"""Structured Streaming jobs that keep the review, comment and metric tables current."""
