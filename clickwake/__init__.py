"""Clickstream and change data capture (CDC) jobs for Apache Spark."""

__version__ = "0.2.0"
