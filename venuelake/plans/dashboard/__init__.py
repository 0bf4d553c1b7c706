"""Dashboard metrics, computed from the latest Silver snapshot."""
