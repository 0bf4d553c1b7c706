"""A Spark lakehouse for the daily catalogue of a club network: API pages, message topic, Bronze, Silver and Gold."""

__version__ = "0.1.0"
