"""File streams: incremental staging, loading and running aggregates."""
