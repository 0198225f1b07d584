"""Packing documents into fixed-length training sequences by bounded-space best fit."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .encoding import encoded, tokenizer_file
from .storage import stored

CAPACITY = 2048
#: Sequences that a task keeps open, and the tokens it gets, in sequences for each open one.
OPEN_BINS, FILLED = 256, 32


class BestFit:
    """Online best fit into bins of ``capacity``, at most ``open_bins`` of them open.

    Bit ``f`` of ``free`` is set while an open bin has ``f`` places left, so the
    tightest bin that takes a piece is the lowest set bit from its length up.
    When too many bins are open, the fullest closes.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.free, self.open, self.made = 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        found = self.bins[space].pop()
        if not self.bins[space]:
            self.free ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset) of a piece."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            found = self._take(space)
        else:
            space, found = self.capacity, self.made
            self.made += 1
        if left := space - length:
            if self.open == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)
            self.free |= 1 << left
            self.bins[left].append(found)
            self.open += 1
        return found, self.capacity - space


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY, open_bins: int = OPEN_BINS) -> DataFrame:
    """``pieces`` with the sequence and offset each goes to.

    Pieces spread evenly over tasks, whatever they hold, and each task places them in
    the order of the table, which must be stored. ``sequence_id`` is unique over all tasks and
    offsets run without gaps from 0. A null length counts as 0; a length over
    ``capacity`` is an error. Columns named like the two new ones are replaced.
    An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumn(length, F.coalesce(F.col(length), F.lit(0)).cast("long"))
    total, longest = pieces.agg(F.sum(length), F.max(length)).first()
    if (longest or 0) > capacity:
        raise ValueError(f"a piece of {longest} does not fit a sequence of {capacity}")
    tasks = max(1, math.ceil((total or 0) / (capacity * open_bins * FILLED)))
    column = pieces.columns.index(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        fit = BestFit(capacity, open_bins)
        for batch in batches:
            placed = np.array([fit.place(n) for n in batch.column(column).to_pylist()], "i8").reshape(-1, 2)
            columns = [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    number = "_".join(["number", *pieces.columns])
    dealt = pieces.withColumn(number, F.monotonically_increasing_id()).repartition(tasks, F.xxhash64(number))
    return dealt.sortWithinPartitions(number).drop(number).mapInArrow(run, schema)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every document's tokens and an end token, cut only where longer than ``capacity``.

    One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked
    for, the ids as little-endian 32-bit integers. Null text counts as empty and
    gives the end token alone; repeated rows each give their pieces.
    """
    path = tokenizer_file(tokenizer)
    end = end_id.to_bytes(2, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in encoded(batches, path):
            rows = []
            for key, ids in zip(keys.to_pylist(), texts):
                ids = np.frombuffer(ids + end, "<u2").astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity].tobytes()
                    rows.append((key, piece, start, len(part) // 4, zlib.crc32(part), *([part] if with_ids else [])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of at most 2048 tokens."""
    return pack(stored(token_pieces(docs, tokenizer, with_ids=with_ids), "pieces"))


ship_with_tasks(__name__)
