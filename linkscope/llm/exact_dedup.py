"""Exact deduplication by recipes of content-defined chunks.

Texts are compared without ASCII white space. Each is cut where its own bytes
say so, and its recipe is the list of its chunks' identifiers. Every distinct
chunk moves once, to verify that an identifier stands for one content only;
after that, documents are compared by their short recipes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .encoding import slices
from .storage import ROW_KEY, stored

SPACE = b" \t\n\x0b\x0c\r"
SHORTEST, LONGEST = 512, 1 << 16
#: A cut follows a byte where the hash of the last 32 bytes starts with this many zero bits.
CUT_BITS = 11
GEAR = np.frombuffer(hashlib.shake_128(b"chunk cuts").digest(1024), "<u4")


def chunk_texts(texts: list[bytes]) -> list[list[bytes]]:
    """The chunks of each text; equal texts give equal chunks wherever they stand."""
    joined = b"".join(texts)
    rolling = GEAR[np.frombuffer(joined, "u1")]
    for step in (1, 2, 4, 8, 16):
        rolling[step:] += rolling[:-step] << np.uint32(step)
    cuts = (np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist()
    cuts.append(len(joined) + SHORTEST)
    out, start, at = [], 0, 0
    for text in texts:
        end, chunks = start + len(text), []
        while start < end:
            # The window must lie inside the text, so the earliest bytes never cut.
            while cuts[at] < start + SHORTEST:
                at += 1
            stop = min(cuts[at], start + LONGEST, end)
            chunks.append(joined[start:stop])
            start = stop
        out.append(chunks)
    return out


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[list[bytes]]]]:
    for batch in batches:
        for rows in slices(batch, 1, 4 << 20):
            texts = [(t or b"").translate(None, SPACE) for t in rows.column(1).cast(pa.binary()).to_pylist()]
            yield rows, texts, chunk_texts(texts)


def recipes(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, row key, code points, SHA-256 of the text without white space, and recipe."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, chunks in _chunked(batches):
            recipe = [b"".join([hashlib.blake2b(c, digest_size=width).digest() for c in cs]) for cs in chunks]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), pc.utf8_length(rows.column(1)).fill_null(0).cast(pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(recipe, pa.binary())],
                names=["doc_id", ROW_KEY, "n_chars", "text_sha256", "recipe"],
            )

    return docs.mapInArrow(run, f"doc_id long, {ROW_KEY} long, n_chars long, text_sha256 string, recipe binary")


def has_collision(docs: DataFrame, width: int) -> bool:
    """Whether two different chunks share an identifier of ``width`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, chunks in _chunked(batches):
            distinct = list({c for cs in chunks for c in cs})
            ids = [hashlib.blake2b(c, digest_size=width).digest() for c in distinct]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(distinct, pa.binary())], names=["id", "chunk"])

    chunks = docs.mapInArrow(run, "id binary, chunk binary")
    contents = chunks.groupBy("id").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return not contents.where("low != high").isEmpty()


def exact_duplicates(docs: DataFrame, width: int = 8, row_key: str | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of texts that are equal without white space, the row with the most code
    points in the original text stays, then the smallest doc_id, null last. Null text
    counts as empty, and all empty texts are equal. Rows that repeat a doc_id
    with an equal text are all counted and share one fate, unless ``row_key`` names a
    column that numbers the rows: it is then returned too, and just one row of each
    group is kept.
    Identifiers that turn out ambiguous are doubled in width, so the result never
    rests on a hash.
    """
    key = (F.col(row_key) if row_key else F.lit(None).cast("long")).alias(ROW_KEY)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), key)
    while has_collision(docs, width):
        width *= 2
    found = stored(recipes(docs, width), "recipes")
    best = F.min(F.struct((-F.col("n_chars")).alias("size"), F.isnull("doc_id").alias("unnamed"), "doc_id", ROW_KEY))
    groups = stored(found.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size")), "recipe-groups")
    groups = groups.select("recipe", F.col("best.doc_id").alias("keep_id"), F.col(f"best.{ROW_KEY}").alias("keep_row"), "group_size")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.col(ROW_KEY).eqNullSafe(F.col("keep_row"))
    return found.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", *([ROW_KEY] if row_key else [])
    )


ship_with_tasks(__name__)
