"""Undirected graph algorithms, implemented as iterative joins and aggregations with reliable checkpoints."""
