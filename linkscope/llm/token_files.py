"""Huffman-coded token files: writing a corpus's ids in document order and reading them back.

A file is a Parquet table whose rows are independent blocks of whole documents.
Each document's ids are one run of canonical Huffman codes, padded to a byte;
``marks`` holds the bit offset of every 512th id, so that a reader decodes all
those stretches side by side through one lookup table. The code lengths, from
which the canonical codes follow, are stored in the ``codes`` folder.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .encoding import encoded, tokenizer_file
from .storage import stored

LONGEST_CODE = 18
STRETCH = 512
BLOCK_IDS = 1 << 20
FILE_IDS = 1 << 24


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Huffman code length of each id with a count, at most ``longest`` bits; 0 for the rest.

    Halving the counts flattens the code until its longest word fits.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), "u1")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights = counts[used].tolist()
    while True:
        parent = [0] * (2 * len(used) - 1)
        heap = [(w, i) for i, w in enumerate(weights)]
        heapq.heapify(heap)
        for node in range(len(used), len(parent)):
            (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
            parent[i] = parent[j] = node
            heapq.heappush(heap, (a + b, node))
        depth = [0] * len(parent)
        for node in range(len(parent) - 2, -1, -1):
            depth[node] = depth[parent[node]] + 1
        if max(depth) <= longest:
            lengths[used] = depth[: len(used)]
            return lengths
        weights = [(w + 1) // 2 for w in weights]


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code word of each id: words of one length count up in id order."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = 1 << (LONGEST_CODE - lengths[order].astype("i8"))
    codes = np.zeros(len(lengths), "u4")
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST_CODE - lengths[order].astype("i8"))
    return codes


def encode_documents(texts: list[bytes], lengths: np.ndarray, codes: np.ndarray) -> list[tuple[int, bytes, bytes]]:
    """(number of ids, code bytes, marks) of each document's 16-bit ids."""
    ids = np.frombuffer(b"".join(texts), "<u2")
    sizes = np.array([len(t) // 2 for t in texts])
    first = np.cumsum(sizes) - sizes
    bits = lengths[ids].astype("i8")
    ends = np.concatenate([[0], np.cumsum(bits)])
    size = -(-(ends[first + sizes] - ends[first]) // 8)
    base = np.cumsum(size) - size
    inside = ends[:-1] - np.repeat(ends[first], sizes)
    at = inside + np.repeat(base * 8, sizes)
    words = codes[ids] << (32 - bits - (at & 7)).astype("u4")
    total = int(size.sum())
    data = np.zeros(total + 4)
    for k in range(4):
        data += np.bincount((at >> 3) + k, (words >> np.uint32(24 - 8 * k)) & 255, total + 4)
    data = data.astype("u1").tobytes()
    return [
        (n, data[b : b + s], inside[f : f + n : STRETCH].astype("<i4").tobytes())
        for n, b, s, f in zip(sizes.tolist(), base.tolist(), size.tolist(), first.tolist())
    ]


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For each possible next 18 bits: id * 32 + code length."""
    table = np.zeros(1 << LONGEST_CODE, "u4")
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.repeat(order.astype("u4") * 32 + lengths[order], 1 << (LONGEST_CODE - lengths[order].astype("i8")))
    table[: len(spans)] = spans
    return table


def decode_block(data: bytes, sizes: np.ndarray, bytes_of: np.ndarray, marks: np.ndarray, table: np.ndarray) -> np.ndarray:
    """All ids of a block, its stretches decoded side by side."""
    padded = np.frombuffer(data + bytes(4), "u1").astype("u4")
    window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    stretches = -(-sizes // STRETCH)
    at = marks.astype("i8") + np.repeat((np.cumsum(bytes_of) - bytes_of) * 8, stretches)
    number = np.arange(len(marks)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    left = np.minimum(np.repeat(sizes, stretches) - number * STRETCH, STRETCH)
    to = np.repeat(np.cumsum(sizes) - sizes, stretches) + number * STRETCH
    order = np.argsort(-left, kind="stable")
    at, to = at[order], to[order]
    active = np.searchsorted(-left[order], -np.arange(STRETCH), "left")
    out = np.zeros(int(sizes.sum()), "<u4")
    for step, n in enumerate(active.tolist()):
        if not n:
            break
        p = at[:n]
        found = table[(window[p >> 3] << (p & 7).astype("u4")) >> np.uint32(32 - LONGEST_CODE)]
        out[to[:n] + step] = found >> np.uint32(5)
        p += found & np.uint32(31)
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1, file_ids: int = FILE_IDS) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending doc_id order.

    Part files follow each other in that order and hold about ``file_ids`` ids.
    Null text counts as empty; repeated rows are all written; an empty table
    gives files without rows.
    """
    spark, tokenizer = docs.sparkSession, tokenizer_file(tokenizer)
    end = end_id.to_bytes(2, "little")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in encoded(batches, tokenizer):
            texts = [t + end for t in texts]
            columns = [keys, pa.array([len(t) // 2 for t in texts], pa.int64()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ids = stored(texts.mapInArrow(tokenize, "doc_id long, n long, ids binary"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, "i8")
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts += np.bincount(np.frombuffer(text, "<u2"), minlength=1 << 16) if len(text) > 1 << 15 else 0
            short = b"".join([t for t in batch.column(0).to_pylist() if len(t) <= 1 << 15])
            counts += np.bincount(np.frombuffer(short, "<u2"), minlength=1 << 16)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    # At most one row for each id of the vocabulary.
    totals = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 << 16, "i8")
    counts[[r.id for r in totals]] = [r.n for r in totals]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")

    files = max(1, math.ceil(int(counts.sum()) / file_ids))
    cuts = [i / files for i in range(1, files)]
    edges = (ids.agg(F.percentile_approx("doc_id", cuts, 100 * files)).first()[0] or []) if cuts else []
    edges = np.unique(np.array(edges, "i8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                keys = rows.column(0)
                file = np.searchsorted(edges, np.asarray(keys.fill_null(-(1 << 63))), "right")
                coded = zip(*encode_documents(rows.column(1).to_pylist(), lengths, codes))
                columns = [pa.array(c, t) for c, t in zip(coded, (pa.int64(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([pa.array(file, pa.int32()), keys, *columns], names=["file", "doc_id", "n", "data", "marks"])

    coded = ids.select("doc_id", "ids").mapInArrow(encode, "file int, doc_id long, n long, data binary, marks binary")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, start = [], 0, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                n += row[2]
                if n >= BLOCK_IDS:
                    yield block(held, start)
                    held, n, start = [], 0, start + n
        if held:
            yield block(held, start)

    def block(rows: list[tuple], start: int) -> pa.RecordBatch:
        file, keys, sizes, data, marks = zip(*rows)
        return pa.RecordBatch.from_pylist([{
            "file": file[0], "start": start, "ids": sum(sizes), "doc_ids": list(keys), "sizes": list(sizes),
            "bytes": list(map(len, data)), "data": b"".join(data), "marks": b"".join(marks),
        }], pa.schema([
            ("file", pa.int32()), ("start", pa.int64()), ("ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("sizes", pa.list_(pa.int64())), ("bytes", pa.list_(pa.int64())), ("data", pa.binary()), ("marks", pa.binary()),
        ]))

    schema = "file int, start long, ids long, doc_ids array<long>, sizes array<long>, bytes array<long>, data binary, marks binary"
    ordered = coded.repartitionById(len(edges) + 1, "file").sortWithinPartitions("file", "doc_id")
    ordered.mapInArrow(gather, schema).write.option("compression", "zstd").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian 32-bit) of every document in the files."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first()[0], "u1")
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per file: where it starts in the whole stream of ids.
    totals = {r.file: r.n for r in blocks.groupBy("file").agg(F.sum("ids").alias("n")).collect()}
    before = dict(zip(sorted(totals), np.cumsum([0, *(totals[f] for f in sorted(totals))]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                file, start, _, keys, sizes, bytes_of, data, marks = (c[row] for c in batch.columns)
                sizes = np.asarray(sizes.values)
                ids = decode_block(data.as_py(), sizes, np.asarray(bytes_of.values), np.frombuffer(marks.as_py(), "<i4"), table)
                ends = np.cumsum(sizes)
                starts = ends - sizes
                texts = [ids[i:j].tobytes() for i, j in zip(starts.tolist(), ends.tolist())]
                columns = [keys.values, pa.array(starts + before[file.as_py()] + start.as_py()), pa.array(sizes), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


ship_with_tasks(__name__)
