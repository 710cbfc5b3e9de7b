"""Row hashing expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwake.functions.names import quoted


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain `xxhash64`, is sensitive to which are null."""
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return F.expr(f"xxhash64({seed:d}, {hash_inputs})")
