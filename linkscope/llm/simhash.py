"""SimHash near-duplicates found through the general pigeonhole principle.

Bits that go together are grouped into partitions, and each partition gets a
threshold of its own such that two fingerprints within the allowed distance are
within the threshold in at least one partition. Dynamic programming picks the
thresholds with the fewest expected probes and candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from ..operators.components import component_roots
from .encoding import slices
from .storage import ROW_KEY, stored

SHINGLE = 3
DISTANCE = 2
#: Larger buckets go through shared midpoints instead of pairs.
PAIRED = 64


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles; 0 without words."""
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    hashes = b"".join([xxh64_digest(line[i:j], 42) for i, j in zip(starts.tolist(), last)])
    bits = np.unpackbits(np.frombuffer(hashes, "u1")).view("u8").reshape(-1, 8)
    # Up to 255 rows of 0/1 bytes add up inside the bytes of 64-bit words.
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255)).view("u1").reshape(-1, 64).sum(0, "i8")
    return int.from_bytes(np.packbits(2 * sums > len(last)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, row_key: str | None = None) -> DataFrame:
    """doc_id, row key (null without ``row_key``) and 64-bit fingerprint of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1, 4 << 20):
                texts = rows.column(1).cast(pa.binary()).to_pylist()
                found = pa.array([fingerprint(t or b"", shingle) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), found], names=["doc_id", ROW_KEY, "fp"])

    key = (F.col(row_key) if row_key else F.lit(None).cast("long")).alias(ROW_KEY)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), key)
    return texts.mapInArrow(run, f"doc_id long, {ROW_KEY} long, fp long")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64))
        for batch in batches:
            values = np.asarray(batch.column(0)).astype("<i8")
            bits = np.unpackbits(values.view("u1").reshape(-1, 8), axis=1, bitorder="little").astype("f4")
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(64 * 64), pa.int32()), pa.array(total.ravel())], names=["cell", "n"])

    cells = prints.select("fp").mapInArrow(run, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(64 * 64)
    counts[[c.cell for c in cells]] = [c.n for c in cells]
    return counts.reshape(64, 64)


def group_bits(counts: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` equal groups, each grown from the bits most correlated with it."""
    share = np.diag(counts) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    likeness = np.abs(counts / total - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(likeness, 0)
    left, groups = list(range(64)), []
    for part in range(parts):
        size = -(-len(left) // (parts - part))
        group = [max(left, key=lambda b: likeness[b, left].sum())]
        while len(group) < size:
            group.append(max((b for b in left if b not in group), key=lambda b: likeness[b, group].sum()))
        left = [b for b in left if b not in group]
        groups.append(group)
    return groups


def plan_probes(counts: np.ndarray, total: int, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """(bits, threshold) per partition probed, at the lowest expected cost.

    With thresholds t and a distance d, sum(t + 1) = d + 1 over the partitions
    finds every pair within d; a partition with t = -1 is not probed.
    """
    share = np.diag(counts) / total
    best = (math.inf, [])
    for parts in range(1, distance + 3):
        table = {0: (0.0, [])}
        for bits in group_bits(counts, total, parts):
            apart = np.zeros(distance + 1)  # chance that a pair differs in 0, 1, ... of the bits
            apart[0] = 1
            for p in (2 * share * (1 - share))[bits]:
                apart = apart * (1 - p) + np.concatenate([[0], apart[:-1]]) * p
            grown = dict(table)
            for used, (cost, chosen) in table.items():
                for t in range(distance + 1 - used):
                    probes = total * sum(math.comb(len(bits), k) for k in range(t + 1))
                    step = cost + probes + total * total / 2 * apart[: t + 1].sum()
                    if step < grown.get(used + t + 1, (math.inf,))[0]:
                        grown[used + t + 1] = (step, [*chosen, (bits, t)])
            table = grown
        best = min(best, table[distance + 1], key=lambda x: x[0])
    return best[1]


def _word(bits) -> int:
    """The signed 64-bit integer with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def flipped(value: Column, bits: Sequence[int], most: int) -> Column:
    """Array of ``value`` with every choice of up to ``most`` of ``bits`` flipped."""
    masks = [_word(c) for k in range(most + 1) for c in combinations(bits, k)]
    return F.transform(F.array(*map(F.lit, masks)), lambda mask: value.bitwiseXOR(mask))


def probe_keys(part: int, bits: Sequence[int], threshold: int) -> Column:
    """Array of the (part, value) buckets that a fingerprint enters for one partition."""
    values = flipped(F.col("fp").bitwiseAND(F.lit(_word(bits))), bits, threshold)
    return F.transform(values, lambda value: F.struct(F.lit(part).alias("part"), value.alias("value")))


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``distance`` bits.

    Buckets of up to 64 are compared pair by pair. Members of larger ones meet
    at shared midpoints instead: two fingerprints are within 2r bits exactly if
    some value is within r bits of both. A midpoint has few members, and each
    links to the smallest, so a bucket's size never counts squared.
    """
    if distance % 2:
        raise ValueError("the distance must be even for midpoints")
    total = prints.count()
    plan = plan_probes(bit_counts(prints), max(total, 1), distance)
    probes = F.concat(*(probe_keys(part, bits, threshold) for part, (bits, threshold) in enumerate(plan)))
    probed = stored(prints.select("fp", F.explode(probes).alias("at")).select("fp", "at.part", "at.value"), "probes")
    sizes = stored(probed.groupBy("part", "value").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    small = probed.join(sizes.where(F.col("n") <= PAIRED), ["part", "value"])
    pairs = F.expr(f"""explode(flatten(transform(fps, (x, i) ->
        transform(filter(slice(fps, i + 2, {PAIRED}), y -> bit_count(x ^ y) <= {distance}), y -> struct(x AS a, y AS b)))))""")
    near = small.groupBy("part", "value").agg(F.collect_list("fp").alias("fps")).select(pairs.alias("pair")).select("pair.*")

    large = probed.join(sizes.where(F.col("n") > PAIRED), ["part", "value"]).select("fp").distinct()
    middle = F.explode(flipped(F.col("fp"), range(64), distance // 2))
    met = large.select("fp", middle.alias("middle")).groupBy("middle").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("fps"))
    shared = met.where(F.size("fps") > 1).select("a", F.explode("fps").alias("b"))
    return near.union(shared)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, row_key: str | None = None) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable through near links.

    One row per row of ``docs``. Texts without words have fingerprint 0 and are
    linked like any other; fewer words than a shingle count as one shingle.
    component_id is null only where no row reachable has a doc_id. If ``row_key``
    names a column that numbers the rows, it is returned too, with ``kept`` true for
    the row with the smallest doc_id of each group.
    """
    found = stored(fingerprints(docs, shingle, row_key), "fingerprints")
    prints = stored(found.groupBy("fp").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW_KEY)).alias("first")), "distinct-fingerprints")
    roots = component_roots(links(prints, distance)).withColumnRenamed("node", "fp")
    rooted = stored(prints.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted")
    classes = stored(rooted.groupBy("root").agg(F.min("first").alias("first")), "classes")
    named = stored(rooted.drop("first").join(classes, "root").select("fp", F.col("first.doc_id").alias("component_id"), F.col(f"first.{ROW_KEY}").alias("keep_row")), "named-fingerprints")
    own = [ROW_KEY, (F.col(ROW_KEY) == F.col("keep_row")).alias("kept")] if row_key else []
    return found.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", *own)


ship_with_tasks(__name__)
