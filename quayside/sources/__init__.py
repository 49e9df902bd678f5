"""I/O for tables, CSV exports, result sinks and atomic snapshots."""
