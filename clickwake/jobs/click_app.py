"""Clickstream job that stores click events and counts them per user.

See docs/settings.md for the available settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwake.functions.names import quoted
from clickwake.jobs.maintenance import write_back
from clickwake.jobs.settings import (
    FEED_SETTING_KEYS,
    Settings,
    validate_setting_keys,
    open_feed,
    open_print_sink,
    open_quarantine,
    open_table,
)
from clickwake.operators.binding import bind_by_position
from clickwake.operators.counts import count_urls
from clickwake.operators.relational import sql
from clickwake.streaming.counting import COUNT_COLUMNS, keep_counts
from clickwake.streaming.ingest import insert_stream
from clickwake.streaming.printing import print_running_counts
from clickwake.streaming.progress import JobCheckpoint
from clickwake.tables import Sink

CLICK_SCHEMA = "record_id BIGINT, user_name STRING, url STRING"
STREAM_VIEW = "click_stream"


class ClickApp:
    """Creates its tables and validates column bindings on construction; writes no rows until started.

    Each sink runs as a separate streaming query on the same view with its own checkpoint, so it
    can be stopped and restarted independently of the others.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        optional_keys = {
            "columns",
            "counts",
            "print",
            "write_back",
            "quarantine",
            "spark",
        }
        validate_setting_keys(settings, {"clicks", "table", "progress"}, optional_keys)
        validate_setting_keys(settings["clicks"], set(), FEED_SETTING_KEYS)
        self._spark = spark
        self._settings = settings
        self._progress = JobCheckpoint(spark, **settings["progress"])
        open_feed(spark, settings["clicks"]).createOrReplaceTempView(STREAM_VIEW)
        order_col = quoted(settings.get("print", {}).get("order", "id"))
        self._rows = sql(spark, f"SELECT id, username, url FROM {STREAM_VIEW}")
        self._clicks = sql(
            spark,
            f"SELECT {order_col} AS seq, username AS user_name, url FROM {STREAM_VIEW}",
        )

        self.table = open_table(
            spark, "click", settings.get("columns", CLICK_SCHEMA), settings["table"]
        )
        bind_by_position(self._rows, self.table)
        self.counts = None
        if "counts" in settings:
            self.counts = open_table(
                spark, "user_counts", COUNT_COLUMNS, settings["counts"], ["user_name"]
            )
            bind_by_position(count_urls(self._clicks), self.counts)
            self.counts.create()
        self.table.create()

    def start(self) -> list[StreamingQuery]:
        """Run the `write_back` step unless a previous run completed it, then start all configured sinks."""
        if "write_back" in self._settings:
            write_back(
                self.table,
                "user_name",
                self._settings["write_back"],
                self._progress.of("table").opening_batch,
            )
        sink_starters = {
            "table": self.start_storing,
            "counts": self.start_counting,
            "print": self.start_printing,
        }
        return [
            start_sink()
            for section, start_sink in sink_starters.items()
            if section in self._settings
        ]

    def start_storing(self) -> StreamingQuery:
        return insert_stream(
            self._rows,
            self.table,
            self._progress.of("table"),
            self._quarantine("table"),
        )

    def start_counting(self) -> StreamingQuery:
        return keep_counts(self._clicks, self.counts, self._progress.of("counts"))

    def start_printing(self) -> StreamingQuery:
        print_sink = open_print_sink(self._spark, self._settings["print"])
        # The default ordering column is the producer-assigned id, which resets whenever the producer restarts.
        allow_late = "order" not in self._settings["print"]
        return print_running_counts(
            self._clicks, print_sink, self._progress.of("print"), allow_late
        )

    def report(self) -> DataFrame:
        """Return each user's row and URL counts from the click table alongside their streaming count."""
        if self.counts is None:
            raise ValueError("the report needs the settings section `counts`")
        stored_df = self.table.read().selectExpr("user_name", "true AS stored", "url")
        return (
            stored_df.unionByName(self.counts.read(), allowMissingColumns=True)
            .groupBy("user_name")
            .agg(
                F.count("stored").alias("table_rows"),
                F.count("url").alias("table_urls"),
                F.max("url_count").alias("url_count"),
            )
        )

    def _quarantine(self, sink_name: str) -> Sink:
        quarantine_settings = self._settings.get("quarantine")
        return open_quarantine(
            self._spark,
            quarantine_settings
            and {"path": f"{quarantine_settings['path']}/{sink_name}"},
        )
