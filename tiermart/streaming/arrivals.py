"""Feed files that keep arriving, carried through the warehouse.

Each micro-batch becomes one incremental load: new rows reach bronze (or
quarantine, with their text), silver and a new star in one publication. The
load is named after the stream's checkpoint and batch number, so a batch that
is replayed after a stop is never loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiermart.plans.silver import DEFAULT_AS_OF
from tiermart.sources.schemas import BRONZE
from tiermart.streaming.sales import read_files
from tiermart.warehouse.loads import load_arrivals
from tiermart.warehouse.storage import Warehouse


def stream_arrivals(
    wh: Warehouse,
    feed: str,
    source_dir: str,
    checkpoint_location: str,
    as_of: dt.date = DEFAULT_AS_OF,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load the files of ``feed`` that are present and not yet loaded, then stop; all in one batch unless limited.

    The warehouse must have been loaded before.
    """

    def load(batch: DataFrame, number: int) -> None:
        load_arrivals(wh, f"{checkpoint_location.rstrip('/')}#{number}", {feed: batch}, as_of)

    stream = read_files(wh.spark, BRONZE[feed], source_dir, files_per_trigger)
    return (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
