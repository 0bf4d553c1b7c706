"""Row-level functions from ``Column`` to ``Column``."""
