"""Data sources and sinks: declared schemas, versioned tables, partitioned tables and database access."""
