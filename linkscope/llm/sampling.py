"""Sampled SentencePiece segmentations that repeat for the same row key, and decoding.

A text is a row of fields, each a run of spaces and what follows up to the next;
as pieces have spaces only in front, none spans two fields. All ways to cut a field into pieces form a lattice: a forward pass sums the
probability of reaching each position, a backward pass draws pieces from the
end in proportion to those sums. Each distinct field is filtered once per run
of rows, and all its occurrences are drawn side by side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .encoding import slices, worker_memory

PIECES = "piece_bpe_32k.model"
MARK = 0x2581  # stands for a space in pieces
UNKNOWN = 1e-5
STEP = np.uint64(0x9E3779B97F4A7C15)


def piece_file(path: str | None = None) -> str:
    """``path``, or the SentencePiece model in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers scattered evenly (the finalizer of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PieceSampler:
    """Samples segmentations with probability proportional to the product of piece weights.

    A unigram model's scores are log probabilities. A BPE model's scores are
    merge ranks; a piece of rank r then weighs 1 / (r + 3), as in Zipf's law.
    """

    def __init__(self, path: str, temperature: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = np.array([model.get_score(i) for i in ids])
        text = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ranked = scores[text].min() < -100
        self.weight = np.where(scores <= 0, 1 / (3 - scores), 1.0) if ranked else np.exp(scores)
        self.weight **= 1 / temperature
        self.bytes = np.zeros(256, "i4")
        table = []
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                table.append(bytes([int(piece[3:5], 16)]))
            else:
                table.append(piece.replace("▁", " ").encode() if i in text or model.is_unused(i) else b"")
        self.table = pa.array(table, pa.large_binary())
        by_length: dict[int, list[tuple[int, int]]] = {}
        # Marks the hashes with which pieces start and those of whole pieces, by their first 22 bits.
        self.begun, self.whole = np.zeros(1 << 22, bool), np.zeros(1 << 22, bool)
        for i in text:
            hashes = self._hashes(model.id_to_piece(i))
            by_length.setdefault(len(hashes), []).append((hashes[-1], i))
            self.begun[[h >> 42 for h in hashes[:-1]]] = True
            self.whole[hashes[-1] >> 42] = True
        self.vocabulary = {n: tuple(np.array(c, t) for c, t in zip(zip(*sorted(v)), ("u8", "i4"))) for n, v in by_length.items()}

    @staticmethod
    def _hashes(piece: str) -> list[int]:
        """Hashes of the piece's first character, its first two, and so on."""
        value, out = np.zeros(1, "u8"), []
        for code in map(ord, piece):
            value = mixed(value + np.uint64(code) + STEP)
            out.append(int(value[0]))
        return out

    def lattice(self, fields: list[str]) -> tuple[np.ndarray, ...]:
        """Where each position's edges begin; edges' running shares, starts and pieces; fields' first and last positions.

        Positions are numbered by their distance from the field's start, so the
        forward pass meets the edges in the order in which they are stored. Its
        sums are fractions with exponents of their own, which never vanish.
        """
        codes = np.frombuffer("".join(fields).encode("utf-32-le"), "<u4").astype("u8")
        sizes = np.fromiter(map(len, fields), "i4", len(fields))
        first = np.cumsum(sizes, dtype="i4") - sizes
        inside = np.arange(len(codes), dtype="i4") - np.repeat(first, sizes)
        codes[codes == MARK] = 0x110000  # a literal mark is no space and is spelled in bytes
        codes[codes == 32] = MARK
        room = np.repeat(sizes, sizes) - inside
        longest = max(self.vocabulary)
        starts, pieces, spans = [], [], []
        at, value = np.arange(len(codes), dtype="i4"), np.zeros(len(codes), "u8")
        single = np.zeros(len(codes), bool)
        for n in range(1, longest + 1):
            keep = room[at] >= n
            at, value = at[keep], value[keep]
            value = mixed(value + codes[at + (n - 1)] + STEP)
            high = (value >> np.uint64(42)).astype("i4")
            if n in self.vocabulary:
                hashes, ids = self.vocabulary[n]
                maybe = np.flatnonzero(self.whole[high])
                found = np.minimum(np.searchsorted(hashes, value[maybe]), len(hashes) - 1)
                hit = hashes[found] == value[maybe]
                starts.append(at[maybe[hit]])
                pieces.append(ids[found[hit]])
                spans.append(np.full(len(starts[-1]), n, "i2"))
                if n == 1:
                    single[starts[-1]] = True
            on = self.begun[high]
            at, value = at[on], value[on]
        rest = np.flatnonzero(~single).astype("i4")
        starts.append(rest)
        spans.append(np.ones(len(rest), "i2"))
        # Characters without a piece: one byte piece, or minus the character until its bytes are written out.
        odd = codes[rest].astype("i4")
        pieces.append(np.where(odd < 128, self.bytes[odd & 127], -odd))
        starts, pieces, spans = map(np.concatenate, (starts, pieces, spans))

        # Field number f's characters have the places i + f before them and i + f + 1 behind them.
        place = np.arange(len(codes), dtype="i4") + np.repeat(np.arange(len(fields), dtype="i4"), sizes)
        # Short integers sort faster.
        distance = np.zeros(len(codes) + len(fields), "i2" if sizes.max() < 1 << 15 else "i4")
        distance[place + 1] = inside + 1
        number = np.empty(len(distance), "i4")
        number[np.argsort(distance, kind="stable")] = np.arange(len(distance), dtype="i4")
        target = number[place[starts] + spans]
        order = np.argsort(target.astype("i8") * (longest + 1) - spans)  # no two edges are equal in both
        target, starts, pieces = target[order], starts[order], pieces[order]
        source = number[place[starts]]
        flow = np.where(pieces < 0, UNKNOWN, self.weight[np.maximum(pieces, 0)])
        total, reach, power = np.ones(len(distance)), np.ones(len(distance)), np.zeros(len(distance), "i4")
        before = np.zeros(len(distance), "i4")
        before[number[place + 1]] = number[place]
        begins = np.searchsorted(target, np.arange(len(distance) + 1, dtype="i4")).astype("i4")
        groups = np.cumsum(np.bincount(distance))
        for i, j in zip(groups, groups[1:]):  # positions at distance 1, 2, ... from a field's start
            e = slice(begins[i], begins[j])
            # In units of the position before the target.
            flow[e] *= np.ldexp(reach[source[e]], power[source[e]] - power[before[target[e]]])
            total[i:j] = np.add.reduceat(flow[e], begins[i:j] - begins[i])
            reach[i:j], shift = np.frexp(total[i:j])
            power[i:j] = power[before[i:j]] + shift
        # Whole numbers, so that a share does not depend on the other fields.
        running = np.cumsum((flow / total[target] * 2.0**32).astype("i8"))
        share = running - np.repeat(np.concatenate([[0], running])[begins[:-1]], np.diff(begins))
        share[begins[groups[0] + 1 :] - 1] = 1 << 32  # a position's last edge takes whatever is left
        return begins, share, source, pieces, number[place[first]], number[place[first] + sizes]

    def sample(self, texts: pa.StringArray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's begin and end."""
        if not len(texts):
            return np.zeros(0, "i4"), np.zeros(1, "i8")
        kind = pa.large_string()
        spaced = pc.binary_join_element_wise(pa.scalar("", kind), texts.cast(kind), pa.scalar(" ", kind))
        ends = np.frombuffer(spaced.buffers()[1], "<i8")[spaced.offset :][: len(spaced) + 1]
        data = np.frombuffer(spaced.buffers()[2], "u1")[: ends[-1]]
        # A field starts with a text and at each space behind another character.
        starts = data == 32
        starts[1:] &= data[:-1] != 32
        starts[ends[:-1]] = True
        edges = np.append(np.flatnonzero(starts), len(data))
        offsets = np.searchsorted(edges, ends)
        fields = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype("<i8")), spaced.buffers()[2]).dictionary_encode()
        begins, share, source, pieces, first, last = self.lattice(fields.dictionary.to_pylist())
        word = np.asarray(fields.indices)
        counts = np.diff(offsets)
        place = np.arange(len(word)) - np.repeat(offsets[:-1], counts)
        state = mixed(np.repeat(seeds, counts) + place.astype("u8") * STEP)
        at, stop, live = last[word], first[word], np.arange(len(word), dtype="i4")
        steps, drawn = np.zeros(len(word), "i4"), []
        while len(live):
            state = mixed(state + STEP)
            chance = (state >> np.uint64(32)).astype("i8")
            edge = begins[at]
            on = np.flatnonzero(share[edge] <= chance)
            while len(on):
                edge[on] += 1
                on = on[share[edge[on]] <= chance[on]]
            drawn.append((live, pieces[edge]))
            steps[live] += 1
            at = source[edge]
            on = at != stop
            at, stop, live, state = at[on], stop[on], live[on], state[on]
        ends = np.cumsum(steps)
        out = np.zeros(int(ends[-1]), "i4")
        for step, (who, piece) in enumerate(drawn):
            out[ends[who] - 1 - step] = piece
        edges = np.concatenate([[0], ends])[offsets]
        if (out < 0).any():
            spelled = [[int(i)] if i >= 0 else self.bytes[list(chr(MARK if i == -0x110000 else -i).encode())].tolist() for i in out[out < 0]]
            sizes = np.ones(len(out), "i8")
            sizes[out < 0] = list(map(len, spelled))
            to = np.concatenate([[0], np.cumsum(sizes)])
            wide = np.repeat(out, sizes)
            wide[np.repeat(out < 0, sizes)] = [b for s in spelled for b in s]
            out, edges = wide, to[edges]
        return out, edges

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ids; the first piece's leading space is not part of it."""
        if not len(ids):
            return [b""] * (len(edges) - 1)
        spelled = self.table.take(pa.array(ids))
        data = memoryview(spelled.buffers()[2])
        at = np.frombuffer(spelled.buffers()[1], "<i8")[: len(ids) + 1][edges].tolist()
        return [bytes(data[i + 1 : j]) for i, j in zip(at, at[1:])]


def sampled_pieces(docs: DataFrame, model: str | None = None, seed: int = 0, temperature: float = 1.0) -> DataFrame:
    """doc_id, pieces and whether decoding them gives the text back, per row of ``docs``.

    The same doc_id, text and ``seed`` give the same pieces on any cluster. Null
    text counts as empty, and an empty text is the single piece of its leading
    space. Higher temperatures sample rarer segmentations more often.
    """
    path = piece_file(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = worker_memory(f"pieces {path} {temperature}", lambda: PieceSampler(path, temperature))
        for batch in batches:
            for rows in slices(batch, 2, 6 << 20):
                texts = rows.column(2).fill_null("")
                ids, edges = sampler.sample(texts, np.asarray(rows.column(1)).astype("u8"))
                back = pa.array(sampler.decode(ids, edges), pa.binary())
                pieces = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pieces, pc.equal(back, texts.cast(pa.binary()))], names=["doc_id", "pieces", "lossless"]
                )

    keyed = docs.select("doc_id", F.xxhash64(F.lit(seed), "doc_id").alias("seed"), F.col("text").cast("string").alias("text"))
    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(run, f"doc_id {kind}, pieces array<int>, lossless boolean")


ship_with_tasks(__name__)
