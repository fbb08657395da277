"""Exact deduplication of redelivered messages using compact bitmap state."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paysieve.schema import POSITION, POSITION_DDL

BLOCK_OFFSETS = 1024

# Pass timestamps as strings and payloads as bytes to avoid precision loss and decoding errors in pandas.
_SERIALIZED_MESSAGE_DDL = f"{POSITION_DDL}, micros STRING, payload BINARY"


def deduplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate a message stream by partition and offset, regardless of lateness or arrival order.

    State is one bitmap per block of :data:`BLOCK_OFFSETS` offsets in a partition. At one bit per message, it needs no
    timeout. Grouping by block spreads a hot partition across tasks, and duplicates are also dropped before the shuffle.
    """
    encoded = messages.selectExpr(
        *POSITION,
        "string(unix_micros(received_at)) AS micros",
        "binary(payload) AS payload",
    )
    blocks = encoded.mapInArrow(
        _drop_batch_duplicates, _SERIALIZED_MESSAGE_DDL
    ).selectExpr("*", f"msg_offset - pmod(msg_offset, {BLOCK_OFFSETS}) AS first_offset")
    deduped = blocks.groupBy("msg_partition", "first_offset").applyInPandasWithState(
        _emit_unseen_messages,
        _SERIALIZED_MESSAGE_DDL,
        "seen BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduped.selectExpr(
        *POSITION,
        "timestamp_micros(bigint(micros)) AS received_at",
        "string(payload) AS payload",
    )


def _drop_batch_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(~batch.select(POSITION).to_pandas().duplicated().to_numpy())


def _emit_unseen_messages(
    block: tuple, parts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = np.unpackbits(
        np.frombuffer(
            state.get[0] if state.exists else bytes(BLOCK_OFFSETS // 8), np.uint8
        )
    )
    for pdf in parts:
        bit_indices, row_indices = np.unique(
            pdf["msg_offset"].to_numpy() - block[1], return_index=True
        )
        yield pdf.iloc[row_indices[seen[bit_indices] == 0]].drop(columns="first_offset")
        seen[bit_indices] = 1
    state.update((np.packbits(seen).tobytes(),))
