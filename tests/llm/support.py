"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df

DOC_COLUMNS = "doc_id BIGINT, text STRING"
PAGE_COLUMNS = "page_id BIGINT, url STRING, html STRING"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """id row_key ROW_KEY_ row kept keep_id group_size count digest fingerprint root size copies source_size
score spans token_ids decoded host paths payload values label draw _salt _likely""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOC_COLUMNS
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for every potentially conflicting name."""
    return with_conflicting_columns(create_df(spark, rows, schema).repartition(3))


def prose(rng: random.Random, num_words: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def read_sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_equals_sql(
    result_df: DataFrame, data_dir: str, table: str, sql: str
) -> None:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        actual = result_df.toArrow()
        expected = pa.table(connection.sql(sql))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
