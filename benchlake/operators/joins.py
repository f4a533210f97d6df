"""Join helpers: broadcast a side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows a lookup side may have to be broadcast.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for a
    catalog and bounded for anything larger.  Beyond the limit the side is
    returned unhinted and the join stays a shuffle join (which adaptive
    execution may still convert when runtime statistics allow it).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
