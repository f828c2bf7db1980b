"""Crawl scheduling and fetch health monitoring."""
