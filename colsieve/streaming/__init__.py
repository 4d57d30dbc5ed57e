"""Structured Streaming scans that update their results as data arrives."""
