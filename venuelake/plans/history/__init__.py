"""Network history: trends, change detection and incremental loads of the daily snapshots."""
