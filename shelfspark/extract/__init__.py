"""Parse raw captures (HTML pages, JSON responses, browser logs) into typed rows."""
