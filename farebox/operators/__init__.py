"""Generic DataFrame operators: staging, unions, deduplication, lookups,
aggregation helpers, data-quality checks and incremental merges."""
