"""Print sinks. They expect two columns: `seq`, the sequence number, and `line`, the text to print.

Output is ordered by `seq`, then by the optional `_step` column, with retractions first among
any remaining ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.names import as_schema
from clickwake.tables.base import Batch
from clickwake.tables.journal import Journal, Part

# The ASCII record and unit separators, which terminals do not display.
RECORD_SEPARATOR = "\x1e"
ESCAPE_MARKER = "\x1f"


def _sort_for_printing(df: DataFrame) -> DataFrame:
    step_columns = ["_step"] if "_step" in df.columns else []
    return df.orderBy(F.asc_nulls_last("seq"), *step_columns, F.desc("line"))


class TextLog:
    """A text file sink with one record per printed line: the sequence number, a tab, and the raw line.

    Lines may contain newlines, so each record ends with a record separator followed by a newline.
    The files remain human-readable and splittable by Spark, and `read` recovers every line.
    Reading the files in path order yields the lines in print order.
    """

    def __init__(self, spark: SparkSession, path: str):
        options = {"lineSep": RECORD_SEPARATOR + "\n"}
        self.journal = Journal(
            spark,
            path,
            as_schema("value STRING"),
            "text",
            options,
            combine=self._as_written,
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        escaped_line = F.replace(
            "line", F.lit(RECORD_SEPARATOR), F.lit(RECORD_SEPARATOR + ESCAPE_MARKER)
        )
        record = F.concat(
            F.expr("coalesce(CAST(seq AS STRING), '')"), F.lit("\t"), escaped_line
        )
        self.journal.append(_sort_for_printing(df).select(record.alias("value")), batch)

    def read(self) -> DataFrame:
        records_df = self.journal.read().selectExpr(
            "value", r"instr(value, '\t') AS tab"
        )
        line = F.replace(
            F.expr("substring(value, tab + 1)"),
            F.lit(RECORD_SEPARATOR + ESCAPE_MARKER),
            F.lit(RECORD_SEPARATOR),
        )
        return records_df.select(
            F.expr("TRY_CAST(left(value, tab - 1) AS BIGINT) AS seq"),
            line.alias("line"),
        )

    def _as_written(self, parts: Sequence[Part]) -> DataFrame:
        sort_key = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS place"
        return (
            self.journal.read(parts)
            .selectExpr("value", sort_key)
            .orderBy("place")
            .select("value")
        )


class Console:
    """A sink that prints to the stdout of the process holding the rows: the terminal or the executor logs.

    Each task prints a contiguous range of sequence numbers in order. A batch replayed after a
    failure is printed again.
    """

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        def print_lines(record_batches):
            for record_batch in record_batches:
                print("\n".join(record_batch["line"].to_pylist()), flush=True)
                yield record_batch.slice(0, 0)

        sorted_df = _sort_for_printing(df).select("line")
        sorted_df.mapInArrow(print_lines, sorted_df.schema).write.format("noop").mode(
            "append"
        ).save()
