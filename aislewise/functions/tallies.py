"""Purchase line counts over raw or pre-aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In pre-aggregated tables, this column holds the number of purchase lines that each row represents.
LINE_COUNT_COL = "_n_tallied_lines"


def line_count(lines: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that counts purchase lines, optionally only those matching ``condition``."""
    condition = F.lit(True) if condition is None else condition
    if LINE_COUNT_COL in lines.columns:
        return F.sum(F.when(condition, F.col(LINE_COUNT_COL)).otherwise(0))
    return F.count(F.when(condition, 1))
