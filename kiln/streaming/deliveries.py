"""Removing redelivered records with state that stays bounded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: So many consecutive sequence numbers of a producer share one state: a bit each.
BLOCK_BITS = 10
BLOCK = 1 << BLOCK_BITS


def first_deliveries(stream: DataFrame, delay_minutes: int = 61) -> DataFrame:
    """The records of ``stream`` without redeliveries: of equal (topic, partition, producer_id, sequence), the first.

    Within a batch the lowest offset is the first; offsets rise from batch to batch.  What has been seen is kept until
    the watermark, ``delay_minutes`` behind the latest ``ts``, is as much later than the last record of the block.
    Records later than the watermark are dropped, since their first delivery may be forgotten.  Records without a
    producer or sequence number cannot be told apart and all stay.
    """
    names = stream.columns
    delay = delay_minutes * 60_000

    def keep(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        if any(pd.isna(part) for part in key):
            for chunk in chunks:
                yield chunk[names]
            return
        rows = pd.concat(list(chunks)).sort_values("offset").drop_duplicates("sequence")
        packed, last = state.get if state.exists else (bytes(BLOCK // 8), 0)
        seen = np.unpackbits(np.frombuffer(packed, np.uint8))
        places = (rows["sequence"] - key[-1] * BLOCK).to_numpy(np.int64)
        new = seen[places] == 0
        seen[places] = 1
        last = max(last, int(rows["ts"].max().timestamp() * 1000))
        state.update((np.packbits(seen).tobytes(), last))
        state.setTimeoutTimestamp(max(last, state.getCurrentWatermarkMs()) + delay)
        yield rows.loc[new, names]

    timed = stream.withWatermark("ts", f"{delay_minutes} minutes")
    blocks = timed.withColumn("_block", F.shiftright("sequence", BLOCK_BITS))
    return blocks.groupBy("topic", "partition", "producer_id", "_block").applyInPandasWithState(
        keep, stream.schema, "seen binary, last long", "append", GroupStateTimeout.EventTimeTimeout
    )
