"""Multi-step jobs that write tables and can be resumed after an interruption."""
