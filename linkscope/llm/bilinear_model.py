"""Language-model scores from a log-bilinear neural network.

The vectors of the two words before a token predict the vector of the token's
class; frequent words are classes of their own, and other words share one by
their ending. The network learns by telling real classes from noise
(noise-contrastive estimation), so training never sums over all classes; scores
do, by batched matrix products, once for each pair of preceding classes. Within a
shared class, words go by their counts over all training texts, which also leave
room for one unseen word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .encoding import slices
from .storage import stored

#: Classes: the end of a text (0), frequent words, and endings. A class fits 16 bits.
WORDS, ENDINGS = 768, 256
CLASSES = WORDS + ENDINGS
#: Most frequent words whose counts every task holds, if no longer than this; others are joined.
COUNTED, LONGEST = 1 << 17, 64
#: Bytes of text or classes that a task works on at a time.
SLICE = 4 << 20
#: Tokens whose vectors are looked up at a time.
SCORED = 1 << 16
DIMENSIONS, BATCH, SHARED_NOISE, NOISE = 16, 4096, 64, 25
#: Rounds of training, each on its share of the texts; small corpora are repeated up to this many batches.
ROUNDS, LEAST_BATCHES, RATE = 4, 800, 0.2


class Network(NamedTuple):
    inputs: np.ndarray  # vector of each class as a preceding word
    mixers: np.ndarray  # matrix of each preceding place
    outputs: np.ndarray  # vector of each class as the next one, and its bias


def first_network(share: np.ndarray) -> Network:
    """A network that knows only how frequent each class is."""
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (2, CLASSES, DIMENSIONS))
    outputs = np.column_stack([vectors[1], np.log(share)])
    return Network(*(x.astype("f4") for x in (vectors[0], np.stack([np.eye(DIMENSIONS) / 2] * 2), outputs)))


def words_of(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words (A-Z lower-cased, cut at ASCII white space), and each occurrence's word and text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.large_binary()).to_pylist()
    of, text = np.asarray(words.indices, "i8"), np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(lists), "i8"))
    real = np.array([w != b"" for w in distinct], bool)[of] if distinct else np.zeros(0, bool)
    return distinct, of[real], text[real]


def word_counts(texts: DataFrame) -> DataFrame:
    """word and n: how often each word occurs in the ``text`` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 0, SLICE):
                distinct, of, _ = words_of(rows.column(0))
                n = np.bincount(of, minlength=len(distinct))
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([distinct[i] for i in used], pa.binary()), pa.array(n[used])], names=["word", "n"])

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending_class(word: bytes) -> int:
    return WORDS + crc32(word[-3:]) % ENDINGS


class Lexicon(NamedTuple):
    """Counts over the training texts; a class's mass is its words' counts with half an occurrence more for each, and for an unseen one."""

    tokens: int
    distinct: int
    ends: int
    counts: dict[bytes, int]
    own: dict[bytes, int]
    mass: np.ndarray


def lexicon(counts: DataFrame, texts: int) -> Lexicon:
    """The lexicon of ``texts`` texts with these word counts; holds at most COUNTED words."""
    by_ending = counts.groupBy((F.crc32(F.substring("word", -3, 3)) % ENDINGS).cast("int").alias("ending"))
    totals = by_ending.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    # Eighths of an octave of the count: the lowest from which on the words still fit.
    octave = F.floor(8 * F.log2("n"))
    short, above, least = counts.where(F.octet_length("word") <= LONGEST), 0, 0
    for level, words in sorted(map(tuple, short.groupBy(octave).count().collect()), reverse=True):
        above += words
        if above > COUNTED:
            least = level + 1
            break
    held = short.where(octave >= least).select("word", "n").toArrow()
    frequent = dict(sorted(zip(held["word"].to_pylist(), held["n"].to_pylist()), key=lambda w: (-w[1], w[0])))
    own = {word: i for i, word in enumerate(list(frequent)[: WORDS - 1], 1)}
    mass = np.full(CLASSES, 0.5)
    mass[0] += texts
    for r in totals:
        mass[WORDS + r.ending] += r.n + r.words / 2
    for word, at in own.items():
        mass[at] = frequent[word] + 0.5
        mass[ending_class(word)] -= frequent[word] + 0.5
    tokens, distinct = sum(r.n for r in totals) + texts, sum(r.words for r in totals) + (texts > 0)
    return Lexicon(tokens, distinct, texts, frequent, own, mass)


def encoded_texts(docs: DataFrame, known: Lexicon) -> DataFrame:
    """Each row of ``docs`` (key, doc_id, learn, text) with its classes, and what its words' counts say.

    ``base`` and ``inside`` hold logarithms of counts: of all words, and of words
    within their classes. Words without a count at hand are listed in ``rare``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        log_mass = np.log10(known.mass)
        for batch in batches:
            for rows in slices(batch, 3, SLICE):
                words, of, text = words_of(rows.column(3))
                counts = np.array([known.counts.get(w, -1) for w in words], "i8")
                classes = np.array([known.own.get(w) or ending_class(w) for w in words], "i8")
                logs = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 0.5), 0)
                inside = np.where(classes < WORDS, 0, logs - log_mass[classes])
                size = rows.num_rows
                lengths = np.bincount(text, minlength=size)
                ends = np.cumsum(lengths + 1)
                ids = np.zeros(len(of) + size, "<u2")
                ids[np.arange(len(of)) + text] = classes[of]
                rare = np.flatnonzero(counts[of] < 0)
                pairs, times = np.unique(text[rare] * max(len(words), 1) + of[rare], return_counts=True)
                places = np.searchsorted(pairs // max(len(words), 1), np.arange(size + 1)).astype("i4")
                listed = pa.StructArray.from_arrays([pa.array([words[i] for i in pairs % max(len(words), 1)], pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], pa.array(lengths + 1), pa.array(np.bincount(text, counts[of] > 0, size).astype("i8") + (known.ends > 0)),
                     pa.array(np.bincount(text, logs[of], size) + np.log10(known.ends + 0.5)), pa.array(np.bincount(text, inside[of], size)),
                     pa.array([ids[i:j].tobytes() for i, j in zip([0, *ends], ends)], pa.binary()), pa.ListArray.from_arrays(pa.array(places), listed)],
                    names=names,
                )

    names = ["key", "doc_id", "learn", "n_tokens", "n_known", "base", "inside", "ids", "rare"]
    schema = "key long, doc_id long, learn boolean, n_tokens long, n_known long, base double, inside double, ids binary, rare array<struct<word: binary, times: long>>"
    return docs.select("key", "doc_id", "learn", "text").mapInArrow(run, schema)


def contexts(ids: list[bytes]) -> np.ndarray:
    """(class before the last, last class, next class) of every token of texts; before a text lie ends."""
    joined = np.frombuffer(b"".join(x for i in ids for x in (bytes(4), i)), "<u2").astype("i4")
    starts = np.cumsum([len(i) // 2 + 2 for i in ids]) - [len(i) // 2 + 2 for i in ids]
    real = np.ones(len(joined), bool)
    real[np.concatenate([starts, starts + 1]).astype(int)] = False
    at = np.flatnonzero(real)
    return np.column_stack([joined[at - 2], joined[at - 1], joined[at]])


def summed(rows: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct row numbers, and the sum of the changes to each."""
    order = np.argsort(rows, kind="stable")
    at = rows[order]
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return at[first], np.add.reduceat(changes[order], first)


class Trainer:
    """Gradient ascent on how well real next classes are told from noise, with steps that shrink as slopes add up."""

    def __init__(self, network: Network, spread: Network, share: np.ndarray):
        self.network, self.spread = (Network(*(x.copy() for x in n)) for n in (network, spread))
        self.up_to, self.odds = np.cumsum(share), np.log(NOISE * share).astype("f4")

    def climb(self, part: int, rows, slope: np.ndarray) -> None:
        self.spread[part][rows] += slope**2
        self.network[part][rows] += RATE * slope / np.sqrt(self.spread[part][rows])

    def learn(self, tokens: np.ndarray, random: np.random.Generator) -> None:
        (inputs, mixers, outputs), real = self.network, tokens[:, 2]
        before = [inputs[tokens[:, place]] for place in (0, 1)]
        guess = np.column_stack([before[0] @ mixers[0] + before[1] @ mixers[1], np.ones(len(tokens), "f4")])
        noise = np.minimum(np.searchsorted(self.up_to, random.random(SHARED_NOISE)), CLASSES - 1)
        of_real, of_noise = outputs[real], outputs[noise]
        miss = 1 / (1 + np.exp(np.einsum("nd,nd->n", guess, of_real) - self.odds[real]))
        false = -NOISE / SHARED_NOISE / (1 + np.exp(self.odds[noise] - guess @ of_noise.T))
        back = (miss[:, None] * of_real + false @ of_noise)[:, :-1]
        self.climb(2, *summed(np.concatenate([real, noise]), np.concatenate([miss[:, None] * guess, false.T @ guess])))
        self.climb(0, *summed(tokens[:, :2].T.ravel(), np.concatenate([back @ m.T for m in mixers])))
        self.climb(1, slice(None), np.stack([b.T @ back for b in before]))


def flat(network: Network, spread: Network) -> np.ndarray:
    return np.concatenate([x.ravel() for x in (*network, *spread)])


def unflat(values: np.ndarray) -> tuple[Network, Network]:
    shapes = [(CLASSES, DIMENSIONS), (2, DIMENSIONS, DIMENSIONS), (CLASSES, DIMENSIONS + 1)] * 2
    parts = np.split(values.astype("f4"), np.cumsum([np.prod(s) for s in shapes])[:-1])
    parts = [p.reshape(s) for p, s in zip(parts, shapes)]
    return Network(*parts[:3]), Network(*parts[3:])


def trained_once(texts: DataFrame, values: np.ndarray, share: np.ndarray, repeats: int) -> np.ndarray:
    """The mean of the networks that the tasks make of one, each from its part of ``texts``, weighted by tokens."""
    parts = 32

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = Trainer(*unflat(np.frombuffer(sent.value[0], "f4")), sent.value[1]), 0
        for rows in (rows for batch in batches for rows in slices(batch, 0, SLICE)):
            tokens = contexts(rows.column(0).to_pylist())
            random = np.random.default_rng(len(tokens))
            for _ in range(repeats):
                for at in np.split(random.permutation(len(tokens)), range(BATCH, len(tokens), BATCH)):
                    trainer.learn(tokens[at], random)
            seen += len(tokens)
        if seen:
            data = [(p * seen).tobytes() for p in np.array_split(flat(trainer.network, trainer.spread).astype("f8"), parts)]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(data), pa.array([seen] * parts)], names=names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for part, data, seen in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(part, [0.0, 0])
                total[0], total[1] = total[0] + np.frombuffer(data), total[1] + seen
        if sums:
            rows = [(part, data.tobytes(), seen) for part, (data, seen) in sums.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.int64()))], names=names)

    names, schema = ["part", "data", "seen"], "part int, data binary, seen long"
    sent = texts.sparkSession.sparkContext.broadcast((values.astype("f4").tobytes(), share))
    means = texts.select("ids").mapInArrow(learn, schema).repartition(parts, "part").mapInArrow(add, schema).collect()
    found = {r.part: np.frombuffer(r.data) / r.seen for r in means}
    return np.concatenate([found[p] for p in range(parts)]) if found else values


def trained(texts: DataFrame, known: Lexicon) -> Network:
    """A network that has learned from every row of ``texts`` (key, ids)."""
    share = known.mass / known.mass.sum()
    network = first_network(share)
    values = flat(network, Network(*(np.full_like(x, 1e-3) for x in network)))
    repeats = max(1, -(-LEAST_BATCHES * BATCH // max(known.tokens, 1)))
    for turn in range(ROUNDS):
        values = trained_once(texts.where(F.pmod("key", F.lit(ROUNDS)) == turn), values, share, repeats)
    return unflat(values)[0]


def class_scores(network: Network, tokens: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Natural log probability of each token's class; ``norms`` keeps the sums over all classes by preceding pair."""
    inputs, mixers, outputs = network
    mixed = [inputs @ m for m in mixers]
    pairs = tokens[:, 0] * CLASSES + tokens[:, 1]
    fresh = np.unique(pairs)
    fresh = fresh[np.isnan(norms[fresh])]
    for at in range(0, len(fresh), BATCH):
        before, last = np.divmod(fresh[at : at + BATCH], CLASSES)
        scores = (mixed[0][before] + mixed[1][last]) @ outputs[:, :-1].T + outputs[:, -1]
        top = scores.max(1)
        norms[fresh[at : at + BATCH]] = np.log(np.exp(scores - top[:, None]).sum(1)) + top
    found = -norms[pairs]
    for at in range(0, len(tokens), SCORED):
        first, last, next_ = tokens[at : at + SCORED].T
        of_next = outputs[next_]
        found[at : at + SCORED] += np.einsum("nd,nd->n", mixed[0][first] + mixed[1][last], of_next[:, :-1]) + of_next[:, -1]
    return found


def class_totals(texts: DataFrame, network: Network) -> DataFrame:
    """``texts`` with ``classes``, the log10 probability of the row's classes, in place of ids."""
    sent = texts.sparkSession.sparkContext.broadcast(network)
    kept = [c for c in texts.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = np.full(CLASSES * CLASSES, np.nan, "f4")
        for batch in batches:
            for rows in slices(batch, 0, SLICE):
                ids = rows.column(0).to_pylist()
                scores = class_scores(sent.value, contexts(ids), norms).astype("f8")
                totals = np.add.reduceat(scores, np.cumsum([0, *(len(i) // 2 for i in ids[:-1])]))
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(totals / np.log(10))], names=[*kept, "classes"])

    return texts.select("ids", *kept).mapInArrow(run, texts.select(*kept).schema.add("classes", "double"))


def text_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), learned from the rows that ``learn`` marks.

    Tokens are a text's words and one end; null counts as empty. Returns per row
    doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (by counts alone, each raised by a half, with room for one unseen word) and
    score (by the model). A null in ``learn`` counts as no. Without training texts,
    all tokens are unseen.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("string").alias("text")
    ).withColumn("key", F.monotonically_increasing_id())
    counts = stored(word_counts(rows.where("learn")), "word-counts")
    known = lexicon(counts, rows.where("learn").count())
    texts = stored(encoded_texts(rows, known), "encoded-texts")
    network = trained(texts.where("learn"), known)

    rare = texts.select("key", F.explode("rare").alias("of")).select("key", "of.word", "of.times")
    seen = rare.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rare = seen.groupBy("key").agg(F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("logs"), F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("more"))
    found = class_totals(texts.drop("rare", "learn"), network).join(rare, "key", "left").fillna(0, ["logs", "more"])
    room = float(np.log10(known.tokens + (known.distinct + 1) / 2))
    return found.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("more")).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("logs") - F.col("n_tokens") * room).alias("base_score"),
        (F.col("classes") + F.col("inside") + F.col("logs")).alias("score"),
    )


ship_with_tasks(__name__)
