"""Filter a large table by a batch's keys while minimizing the data scanned and shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from clickwake.functions.names import quoted

MAX_BROADCAST_BYTES = 64 << 20
# Hash table overhead per key, excluding the values themselves.
BYTES_PER_KEY = 48
# Up to this table size, joining directly is cheaper than collecting key statistics first.
SMALL_TABLE_BYTES = 32 << 20
# Maximum number of 64-bit words in the bitmap filter used when the keys are too large to broadcast.
BITMAP_WORDS = 1 << 22


def with_likely_match(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add `_likely`, true for every row that matches a row of `keys` on its columns, plus a few false positives.

    The keys are hashed into a bounded-size bitmap (a single-hash Bloom filter), which is broadcast to avoid shuffling `df`.
    """
    key_hash = F.xxhash64(
        *(F.col(quoted(name)).cast(dict(df.dtypes)[name]) for name in keys.columns)
    )
    index_cols = {
        "_word": F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS)),
        "_bit": key_hash.bitwiseAND(63).cast("int"),
    }
    bitmap = (
        keys.withColumns(index_cols)
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
    )
    joined = df.withColumns(index_cols).join(F.broadcast(bitmap), "_word", "left")
    return joined.withColumn("_likely", F.expr("getbit(_bits, _bit) <=> 1")).drop(
        "_bits", *index_cols
    )


def null_safe_join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi or anti join on all columns of `keys`."""
    aliased_keys = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(f'_wanted_{name}')}" for name in keys.columns
    )
    return df.join(aliased_keys, F.expr(join_condition), how)


def _prefilter_for_join(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Limit the scan to the keys' min/max ranges, then broadcast the keys if they fit or apply a bitmap filter if not."""
    range_cols = [
        quoted(field.name)
        for field in keys.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    length_exprs = (
        f"coalesce(octet_length(CAST({quoted(name)} AS STRING)), 0)"
        for name in keys.columns
    )
    size_bytes, *ranges = keys.selectExpr(
        f"coalesce(sum({BYTES_PER_KEY}L + {' + '.join(length_exprs)}), 0)",
        *(
            f"struct(min({name}), max({name}), any({name} IS NULL))"
            for name in range_cols
        ),
    ).first()
    for name, (low, high, has_null) in zip(range_cols, ranges):
        in_range = F.lit(False) if low is None else F.col(name).between(low, high)
        df = df.where(in_range | F.isnull(name) if has_null else in_range)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df, F.broadcast(keys)
    return with_likely_match(df, keys).where("_likely").drop("_likely"), keys


def filter_by_keys(
    df: DataFrame, keys: DataFrame, table_size_bytes: int | None = None
) -> DataFrame:
    """Return the rows that match a row of `keys` on all of its columns, using null-safe equality.

    Log offsets and counters mostly increase, so a micro-batch's key range covers only the most
    recent data regardless of the table's age. Few non-matching rows are shuffled, even for large
    key sets. `table_size_bytes` is the stored size of the table, if known.
    """
    if table_size_bytes is None or table_size_bytes > SMALL_TABLE_BYTES:
        df, keys = _prefilter_for_join(df, keys)
    return null_safe_join_on_keys(df, keys, "left_semi")
