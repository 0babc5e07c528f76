"""Looking at a batch: the first rows of a frame, in batch or per micro-batch."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

DEFAULT_ROWS = 100


def batch_preview(df: DataFrame, rows: int = DEFAULT_ROWS) -> DataFrame:
    """The first `rows` rows (a preview; the limit is the point)."""
    return df.limit(rows)


def show_batch(df: DataFrame, title: str, rows: int = DEFAULT_ROWS) -> None:
    """Shows the first rows of a micro-batch on the driver's error output, beside its log."""
    print(title, *df.take(rows), sep="\n", file=sys.stderr)


def start_console_preview(stream: DataFrame, rows: int = DEFAULT_ROWS, trigger: dict | None = None,
                          checkpoint: str | None = None) -> StreamingQuery:
    """Prints the first `rows` rows of every micro-batch to the driver's console."""
    writer = stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
