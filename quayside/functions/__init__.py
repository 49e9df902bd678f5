"""Row-level and aggregate column expressions that use only built-in Spark functions."""
