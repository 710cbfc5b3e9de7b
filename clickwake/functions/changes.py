"""Changelog operation types and related column expressions.

A changelog is an append-only DataFrame with two metadata columns before the data columns: `op`,
the operation type, and `seq`, the source log position. `+I` is an insert and `-D` is a delete.
An update is a `-U` with the before image and a `+U` with the after image, both at the same position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RETRACT_OPS = ("-D", "-U")
ADD_OPS = ("+I", "+U")
# Changes at the same log position are applied in this order.
CHANGE_OPS = RETRACT_OPS + ADD_OPS


def is_valid_op() -> Column:
    return F.expr(f"coalesce(op IN {CHANGE_OPS}, false)")


def is_addition() -> Column:
    return F.expr(f"op IN {ADD_OPS}")


def change_sign() -> Column:
    """Return 1 for an addition and -1 for a retraction."""
    return F.expr(f"IF(op IN {ADD_OPS}, 1L, -1L)")


def op_sort_order() -> Column:
    """Return the sort key that breaks ties between changes at the same log position."""
    return F.expr(f"array_position(array{CHANGE_OPS}, op)")


def explode_row_changes(before_col: str, after_col: str) -> Column:
    """Generate the minimal `(op, image)` rows for the change from `before_col` to `after_col`.

    A null image means the row does not exist. Equal images produce no rows.
    """
    return F.expr(f"""
        inline(CASE
            WHEN {before_col} <=> {after_col} THEN NULL
            WHEN {before_col} IS NULL THEN array(struct('+I' AS op, {after_col} AS image))
            WHEN {after_col} IS NULL THEN array(struct('-D' AS op, {before_col} AS image))
            ELSE array(struct('-U' AS op, {before_col} AS image), struct('+U' AS op, {after_col} AS image))
        END)""")
