"""The Structured Streaming detection job, its backfill and its backlog report."""
