"""Results that later steps read more than once, as tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillroll.sources.store import store_root


def stored(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """The same rows, written once and read back.

    Like a reliable checkpoint this survives lost executors, but compressed
    columns take about a third of the space.
    """
    path = f"{store_root(rows.sparkSession)}/corpus/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
