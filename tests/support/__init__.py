"""Test helpers: input tables, comparisons and pure Python reference implementations of the jobs."""
