"""Each record of a stream once, remembering the log's offsets in little space.

A log can repeat records, and a restart can replay them. Remembering every
record's id takes a state row each. Here a state row covers a block of
``BLOCK`` offsets of one partition: a compressed bitmap of those seen. A block read
without gaps takes a few bytes, and one with gaps at most a bit per offset, so
the state grows with the gaps of the log and hardly with its records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 1 << 14

_SEEN = T.StructType([T.StructField("seen", T.BinaryType())])


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one block whose offsets neither the state nor an earlier row holds."""
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), dtype=np.uint8)).view(bool)
    else:
        seen = np.zeros(BLOCK, dtype=bool)
    for rows in frames:
        places = rows["offset"].to_numpy(dtype="int64") % BLOCK
        _, first = np.unique(places, return_index=True)
        new = np.sort(first[~seen[places[first]]])
        seen[places[new]] = True
        yield rows.iloc[new].drop(columns="_block")
    state.update((zlib.compress(np.packbits(seen).tobytes(), 1),))


def first_deliveries(records: DataFrame) -> DataFrame:
    """Rows of a stream of records, each ``(topic, partition, offset)`` once over
    all micro-batches. Other columns are kept as they are."""
    times = [f.name for f in records.schema.fields if isinstance(f.dataType, T.TimestampType)]
    # as numbers, times pass through Python unchanged in every session time zone
    plain = records.withColumns({name: F.unix_micros(name) for name in times}) if times else records
    blocks = plain.withColumn("_block", F.floor(F.col("offset") / BLOCK))
    kept = blocks.groupBy("topic", "partition", "_block").applyInPandasWithState(
        _unseen, plain.schema, _SEEN, "append", GroupStateTimeout.NoTimeout
    )
    return kept.withColumns({name: F.timestamp_micros(name) for name in times}) if times else kept
