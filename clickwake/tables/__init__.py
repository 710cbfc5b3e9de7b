"""Tables and sinks: Parquet and JDBC tables, journals, and console and text log output."""

from clickwake.tables.base import Batch, Relation, Sink, Table, declared_table
from clickwake.tables.database import Database
from clickwake.tables.jdbc import JdbcTable
from clickwake.tables.journal import Journal
from clickwake.tables.outbox import Outbox
from clickwake.tables.parquet import ParquetFiles, ParquetTable
from clickwake.tables.printers import Console, TextLog

__all__ = [
    "Batch",
    "Console",
    "Database",
    "JdbcTable",
    "Journal",
    "Outbox",
    "ParquetFiles",
    "ParquetTable",
    "Relation",
    "Sink",
    "Table",
    "TextLog",
    "declared_table",
]
