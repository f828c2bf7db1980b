"""Structured Streaming jobs that incrementally update tables as crawl data arrives."""
