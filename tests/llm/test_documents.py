"""Corpus operators on small tables with odd rows, against plain-Python versions."""

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkscope.llm import encoding, exact_dedup, languages, packing, quality, queries, sampling, simhash, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, length long"
LONG = " ".join(f"word{i % 97} it's, œuvre{i % 31}!" for i in range(20_000))
#: Made-up texts: null, empty, repeated, spaced differently, one character apart, and very long.
TEXTS = {
    1: "The quick brown fox jumps over the lazy dog. " * 30, 2: "The  quick brown fox jumps over\nthe lazy dog.\t" * 30,
    3: None, 4: "", 5: " \n\t ", 6: "one", 7: "ONE", 8: "a b", 9: LONG, 10: LONG + "x", 11: LONG, 12: "naïve café ▁ 漢字 \U0001f600\x1c <|endoftext|> don't",
    13: "The quick brown fox jumps over the lazy dog. " * 30 + "End", 14: "\u00a0", 15: "x" * 5000, 16: "12 34",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", None, None, "clash", 7) for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for key, text in TEXTS.items():
        groups[re.sub("[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key))
    expected = {
        (key, min(group)[1], len(group), key == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items() for _, key in group
    }
    assert set(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected
    # One-byte identifiers collide and are widened until they do not.
    assert set(map(tuple, exact_dedup.exact_duplicates(docs, width=1).collect())) == expected
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_dropping_copies_keeps_other_texts_with_the_same_or_no_id(spark):
    # Made-up texts; "b" repeats under another id, and one copy of "a" shares its id with it.
    rows = [(None, "first text here"), (None, "another one entirely"), (None, None), (5, "b of a kind"), (5, "a thing apart"),
            (2, "a thing  apart"), (7, "b of a kind"), (7, "last of them all"), (7, "last of them all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = {(None, "first text here"), (None, "another one entirely"), (None, None), (5, "b of a kind"), (2, "a thing  apart"), (7, "last of them all")}
    for stage in (corpus_pipeline.drop_equal_documents, corpus_pipeline.drop_near_documents):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = list(map(tuple, kept.collect()))
        assert len(found) == len(expected) and set(found) == expected


def test_copies_without_an_id(spark):
    # Made-up texts; a row without an id never stands for one that has one.
    docs = spark.createDataFrame([(None, "the same text"), (5, "the same text"), (7, "the same text"), (None, "alone")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {(None, 5, 3, False), (5, 5, 3, True), (7, 5, 3, False), (None, None, 1, True)}
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(None, 5), (5, 5), (7, 5), (None, None)}


def test_equal_texts_are_cut_alike_wherever_they_stand():
    text = os.urandom(50_000)
    alone, = exact_dedup.chunk_texts([text])
    after = exact_dedup.chunk_texts([b"other" * 999, text, b""])
    assert alone == after[1] and b"".join(alone) == text and len(alone) > 5 and after[2] == []


def plain_fingerprint(text):
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = {k: plain_fingerprint(t) for k, t in TEXTS.items()}
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: r.fingerprint for k, r in found.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    assert [found[k].component_id for k in (1, 2, 3, 4, 5, 7, 11)] == [1, 1, 3, 3, 3, 6, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("paired", [64, 2])
def test_links_connect_just_what_near_pairs_do(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)  # 2 sends nearly all through midpoints
    random = np.random.default_rng(5)
    values = {0}
    for centre in random.integers(-(1 << 62), 1 << 62, 12).tolist():
        for _ in range(15):
            values.add(centre)
            centre ^= int(sum(1 << int(b) for b in random.choice(62, random.integers(1, 4), replace=False)))
    values = sorted(values)

    def classes(edges):
        label = {v: v for v in values}
        for _ in values:
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
        return label

    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    links = [(r.a, r.b) for r in simhash.links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
    assert classes(links) == classes(near)


def test_thresholds_cover_every_pair():
    random = np.random.default_rng(1)
    bits = random.integers(0, 2, (500, 64)).astype(float)
    for distance in (2, 4):
        for total in (500, 10**9):
            plan = simhash.plan_probes(bits.T @ bits * total / 500, total, distance)
            assert sum(t + 1 for _, t in plan) == distance + 1
            used = [b for part, _ in plan for b in part]
            assert len(used) == len(set(used))


def test_token_files_round_trip(docs, tokenizer, tmp_dir):
    token_files.write_token_files(docs.union(docs.where("doc_id = 6")), f"{tmp_dir}/files", file_ids=50_000)
    rows = token_files.read_token_files(docs.sparkSession, f"{tmp_dir}/files").orderBy("start").collect()
    start, keys = 0, sorted([*TEXTS, 6])
    assert [r.doc_id for r in rows] == keys
    for r in rows:
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(docs.limit(0), f"{tmp_dir}/none")
    assert token_files.read_token_files(docs.sparkSession, f"{tmp_dir}/none").count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.zeros(1 << 16, "i8")
    counts[:40] = [2**k for k in range(40)]  # would need 39 bits
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= 18 and (lengths[:40] > 0).all() and not lengths[40:].any()
    assert (2.0 ** -lengths[:40].astype(float)).sum() == 1


def test_packing(docs, tokenizer):
    rows = packing.pack_documents(docs, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in TEXTS.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        found = sorted(pieces[key], key=lambda r: r.piece)
        assert b"".join(r.ids for r in found) == np.array(ids, "<u4").tobytes()
        assert [r.start for r in found] == list(range(0, len(ids), 2048))
        assert all(r.ids_crc32 == crc(np.frombuffer(r.ids, "<u4")) for r in found)
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)]).tolist()]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 2048
    total = sum(r.length for r in rows)
    assert len(sequences) <= total / 2048 * 1.02 + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_best_fit_closes_the_fullest_bin():
    fit = packing.BestFit(10, open_bins=2)
    assert [fit.place(n) for n in (7, 6, 5, 3, 4, 5)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 5), (3, 0)]
    tight = packing.BestFit(10, open_bins=9)
    assert [tight.place(n) for n in (6, 7, 3, 4, 10)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0)]


def test_sampled_pieces(docs):
    rows = {r.doc_id: r for r in sampling.sampled_pieces(docs).collect()}
    again = {r.doc_id: r for r in sampling.sampled_pieces(docs.repartition(7)).collect()}
    assert rows == again and set(rows) == set(TEXTS) and all(r.lossless for r in rows.values())
    assert rows[9].pieces != rows[11].pieces  # equal texts, other keys
    other = {r.doc_id: r for r in sampling.sampled_pieces(docs, seed=1).collect()}
    assert rows[9].pieces != other[9].pieces
    assert sampling.sampled_pieces(docs.limit(0)).count() == 0


def test_sampling_follows_the_lattice():
    import pyarrow as pa

    sampler = sampling.PieceSampler(sampling.piece_file())
    spelled = {t.decode(): i for i, t in enumerate(sampler.table.to_pylist()) if t and i > 258}

    def paths(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if piece := spelled.get(rest[:n]):
                yield from (((piece, *p), w * sampler.weight[piece]) for p, w in paths(rest[n:]))

    def check(text, n=40_000):
        weights = dict(paths(" " + text))
        ids, edges = sampler.sample(pa.array([text] * n), np.arange(n, dtype="u8"))
        seen = defaultdict(int)
        for i, j in zip(edges, edges[1:]):
            seen[tuple(ids[i:j].tolist())] += 1
        assert set(seen) <= set(weights)
        assert all(abs(seen[p] / n - w / sum(weights.values())) < 0.012 for p, w in weights.items())

    check("these")
    check("   a")  # pieces for runs of spaces
    # Pieces lie across any place of a long run, and its probabilities do not vanish.
    n = 300
    ids, edges = sampler.sample(pa.array(["the" * 1000] * n), np.arange(n, dtype="u8"))
    sizes = np.array([len(t or b"") for t in sampler.table.to_pylist()])
    ends = [set(np.cumsum(sizes[ids[i:j]]).tolist()) for i, j in zip(edges, edges[1:])]
    assert all(max(e) == 3001 for e in ends)
    assert all(0 < sum(at in e for e in ends) < n for at in range(48, 2977, 48))


def test_languages(docs, spark):
    # Made-up sentences, enough to tell the two languages apart.
    texts = {"en": "the house with the green door that they were watching ", "de": "das haus mit der grünen tür und die schöne straße "}
    rows = [(k, t * 5, k) for k, t in texts.items()] + [("x", None, "en"), ("y", "ohne sprache", None)]
    model = languages.train_languages(spark.createDataFrame(rows, "doc_id string, text string, lang string"))
    assert model.languages == ["de", "en"]
    main, share, shares = languages.identify((texts["en"] * 30 + texts["de"] * 15).encode(), model)
    assert main == "en" and set(shares) == {"en", "de"} and 0.5 < share < 0.8
    assert languages.identify(texts["de"].encode(), model) == ("de", 1.0, {"de": 1.0})
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict_languages(docs, model).collect()}
    assert {k for k, v in found.items() if v == ("und", 0.0)} == {3, 4, 5, 14, 16}
    assert not any(map(languages.has_letter, map(str.encode, ("½ ²", "① Ⅳ_", "12")))) and languages.has_letter("1 ½é".encode())
    assert languages.keep_identified(docs, model).columns == docs.columns
    none = languages.train_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.predict_languages(docs, none).collect()} == {"und"}


def test_random_letters_are_in_no_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    random = np.random.default_rng(8)
    # Made-up texts: random letters, and a sentence of the table's own words among numbers.
    letters = ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz   "), 300)) for _ in range(20)]
    known = " 4929-1203 ".join(docs.where("lang = 'en'").first().text.split()[:20])
    added = spark.createDataFrame([(-i - 1, t, None) for i, t in enumerate([known, *letters])], docs.schema)
    kept = queries.keep_known_languages(docs.union(added), docs)
    assert {r.doc_id for r in kept.where("doc_id < 0").collect()} == {-1}
    assert kept.where("doc_id >= 0").count() == docs.where(r"text RLIKE '\\p{L}'").count()


def test_documents_stay_when_their_languages_are_unknown(spark, docs, tmp_dir):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    lettered = {k for k, t in TEXTS.items() if re.search(r"[^\W\d_]", t or "")}
    unlabelled.write.parquet(f"{tmp_dir}/none/documents.parquet")
    docs.write.parquet(f"{tmp_dir}/some/documents.parquet")
    for folder in ("none", "some"):
        kept = corpus_pipeline.keep_known_languages(spark, unlabelled, f"{tmp_dir}/{folder}")
        assert {r.doc_id for r in kept.collect()} == lettered


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    both = docs.join(labels.select("doc_id", "quality"), "doc_id").withColumn("fold", F.crc32(F.col("doc_id").cast("string")) % 3)
    field = quality.train_quality(both.where("fold != 0"))
    held = quality.quality_scores(both.where("fold = 0"), field).join(labels, "doc_id").collect()
    right = sum((r.score >= 0.5) == r.quality for r in held)
    assert right >= 0.95 * len(held) > 50


def test_many_languages_share_the_counters(spark, monkeypatch):
    monkeypatch.setattr(languages, "LANGUAGES", 3)
    # Made-up languages, each with letters of its own.
    rows = [(f"l{i:02}", " ".join(f"{chr(97 + i)}{chr(98 + i)}{c}" for c in "aeiou") * 9) for i in range(20)]
    model = languages.train_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.logs.size <= 3 * languages.COUNTERS and model.languages == [lang for lang, _ in rows]
    assert [languages.identify(text.encode(), model)[0] for _, text in rows] == model.languages


def test_long_words_are_not_remembered():
    encoder = encoding.WordEncoder(encoding.tokenizer_file())
    encoder.encode(pa.array([" ".join("ab" * n for n in range(1, 200))]))
    assert len(encoder) > 20 and max(map(len, encoder)) <= encoding.LONGEST


def test_marginals_match_all_labelings():
    random = np.random.default_rng(9)
    own, stay = random.normal(size=6), np.array([0.7, 0.4])
    weights = {}
    for labels in itertools.product((0, 1), repeat=6):
        pairs = sum(stay[a] for a, b in zip(labels, labels[1:]) if a == b)
        weights[labels] = math.exp(own @ labels + pairs)
    ahead, back = quality.messages(own, stay, np.ones(6))
    expected = [sum(w for x, w in weights.items() if x[t]) / sum(weights.values()) for t in range(6)]
    assert np.allclose(quality.sigmoid(ahead + back), expected)


def test_mixture_reaches_the_highest_likelihood():
    logs = np.log([[0.7, 0.2, 0.1], [0.1, 0.3, 0.6]])
    n = np.array([30.0, 20.0, 50.0])
    share, likelihood = languages.mixture(logs, n, steps=500)
    tried = [(float(n @ np.log(np.exp(logs).T @ [a, 1 - a])), a) for a in np.linspace(0.001, 0.999, 999)]
    assert abs(likelihood - max(tried)[0]) < 1e-3 and abs(share[0] - max(tried)[1]) < 2e-3


def test_lines_late_in_a_document_are_learned(spark):
    # Made-up documents that only differ after their hundredth line.
    good = [("plain words of a calm line\n" * 150, 1)] * 20
    bad = [("plain words of a calm line\n" * 100 + "$$ ## %% ^^ ||\n" * 50, 0)] * 20
    field = quality.train_quality(spark.createDataFrame([(i, *r) for i, r in enumerate(good + bad)], "doc_id long, text string, quality int"))
    assert quality.score_text(bad[0][0].encode(), field) < 0.3 < 0.7 < quality.score_text(good[0][0].encode(), field)


def test_quality_of_odd_texts(docs):
    field = quality.train_quality(docs.limit(0).withColumn("quality", F.lit(1)))
    scores = quality.quality_scores(docs, field).collect()
    assert len(scores) == len(TEXTS) and {r.score for r in scores} == {0.5}
    assert quality.keep_good(docs, field).count() == len(TEXTS)


def test_the_strangest_of_many_clean_texts_counts(spark):
    # Made-up sentences, and one text of random letters among them.
    usual = "the house with the green door that they were watching "
    model = languages.train_languages(spark.createDataFrame([(usual * 5000, "en")], "text string, lang string"))
    odd = "".join(np.random.default_rng(10).choice(list("abcdefghijklmnopqrstuvwxyz "), 300))
    text = F.when(F.col("id") == 7, odd).otherwise(usual)
    clean = spark.range(20_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    expected = languages.strangeness(odd.encode(), model)
    assert expected > 0 and languages.usual_strangeness(clean, model, 1.0) == pytest.approx(expected)
