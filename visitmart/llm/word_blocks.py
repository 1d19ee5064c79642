"""Tokens and their n-gram histories, partitioned into blocks by one word of the history.

Tokens are shuffled as tiles: compressed int32 matrices with one column per token. A tile's ``turn`` is the sort key
that determines when it is processed within its block.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from visitmart.llm.arrays import find_runs
from visitmart.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    to_record_batch,
    iter_chunks,
)

PACKED_BATCH_SCHEMA = "block long, turn long, tokens long, height long, packed binary"

Turns = Iterator[tuple[int, Iterator[np.ndarray]]]

_CHUNK_TOKENS = 1 << 16


def to_matrix_tiles(
    matrix: np.ndarray, blocks: np.ndarray, turns: np.ndarray
) -> Columns:
    """Group the columns of ``matrix`` by block and turn, and pack them into compressed tiles."""
    keys = [
        key.astype(np.min_scalar_type(key.max(initial=0))) for key in (turns, blocks)
    ]
    order = np.lexsort(keys)
    turns, blocks = (key.take(order) for key in keys)
    starts, counts = find_runs(blocks, turns, np.arange(len(order)) // _CHUNK_TOKENS)
    # Split into byte planes: bytes of the same significance compress better when stored together.
    planes = (
        matrix.take(order, axis=1)
        .view(np.uint8)
        .reshape(len(matrix), len(order), 4)
        .transpose(2, 0, 1)
    )
    codec = pa.Codec("zstd")
    packed = [
        codec.compress(planes[..., pos : pos + count].ravel(), asbytes=True)
        for pos, count in zip(starts, counts)
    ]
    return [
        blocks[starts],
        turns[starts],
        counts,
        np.full(len(starts), len(matrix)),
        pa.array(packed, pa.binary()),
    ]


def concat_tiles(tiles: Iterable[dict]) -> np.ndarray:
    """Decompress one or more tiles and concatenate their matrices horizontally."""
    codec, parts = pa.Codec("zstd"), []
    for tile in tiles:
        data = codec.decompress(
            tile["packed"], 4 * tile["height"] * tile["tokens"], asbytes=True
        )
        parts.append(np.frombuffer(data, np.uint8).reshape(4, tile["height"], -1))
    return np.stack(list(np.concatenate(parts, axis=2)), axis=2).view(np.int32)[..., 0]


def map_blocks(
    tiles: DataFrame, func: Callable[[Turns], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each block. It receives the block's turns in order, each as a stream of small matrices."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (tile for chunk in iter_chunks(batches) for tile in chunk.to_pylist())
        for _, block in groupby(stream, itemgetter("block")):
            for columns in func(
                (turn, _iter_matrix_chunks(group))
                for turn, group in groupby(block, itemgetter("turn"))
            ):
                yield to_record_batch(columns, arrow_schema)

    return (
        tiles.repartition("block")
        .sortWithinPartitions("block", "turn")
        .mapInArrow(map_partition, schema)
    )


def _iter_matrix_chunks(tiles: Iterable[dict]) -> Iterator[np.ndarray]:
    buffer, token_count = [], 0
    for tile in tiles:
        buffer.append(tile)
        if (token_count := token_count + tile["tokens"]) >= _CHUNK_TOKENS:
            yield concat_tiles(buffer)
            buffer, token_count = [], 0
    if buffer:
        yield concat_tiles(buffer)
