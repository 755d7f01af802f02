"""Shuffle records of a few small integers in bulk.

One Spark row per token would be several times as large as the text. Instead, all records that a batch
sends to the same shard are packed into a single row of variable-length integers.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from buzztape.llm.succinct import decode_varints, encode_varints
from buzztape.llm.tokens import run_bounds


def pack(columns: Sequence[np.ndarray], bounds: np.ndarray) -> pa.Array:
    """Encode the records between each pair of consecutive bounds as one packet. Values must be non-negative."""
    encoded, starts = encode_varints(np.stack(columns, axis=1).ravel())
    offsets = pa.py_buffer(starts[bounds * len(columns)].astype(np.int32))
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(encoded)]
    )


def shard_sort_order(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by shard, as used by ``pack_by_shard``."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def pack_by_shard(
    columns: Sequence[np.ndarray], shards: np.ndarray
) -> dict[str, pa.Array]:
    """Pack records into one ``packet`` per destination ``shard``, preserving their order within each shard."""
    order = shard_sort_order(shards)
    bounds = run_bounds(shards[order])
    packets = pack([column[order] for column in columns], bounds)
    return {
        "shard": pa.array(shards[order[bounds[:-1]]], pa.int64()),
        "packet": packets,
    }


def unpack(
    packets: pa.Array | pa.ChunkedArray, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode all records into ``n_columns`` columns, and return them with the record offset of each packet."""
    payloads = packets.to_pylist()
    encoded = np.frombuffer(b"".join(payloads), np.uint8)
    value_offsets = np.searchsorted(
        np.flatnonzero(encoded < 128), np.cumsum([0, *map(len, payloads)])
    )
    return (
        np.ascontiguousarray(decode_varints(encoded).reshape(-1, n_columns).T),
        value_offsets // n_columns,
    )
