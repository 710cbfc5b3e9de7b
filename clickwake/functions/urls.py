"""URL parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_query_string(url: Column | str) -> Column:
    """Return the URL without its query string."""
    return F.substring_index(url, "?", 1)
