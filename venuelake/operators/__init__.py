"""Domain-agnostic DataFrame operators that return exact results even under heavy key skew.

Functions that run on executors are nested so that Spark serializes them by value and executors do not need this package.
"""
