"""Data profiling, quality checks and remediation reports for every layer."""
