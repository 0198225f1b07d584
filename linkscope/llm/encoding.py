"""Token ids of whole texts, encoding each distinct word once per worker.

The word-level BPE file lower-cases its input and drops white space, so no
token spans two words and a text's ids are its words' ids in order. Running
the tokenizer over every occurrence costs about ten times as much as looking
words up, so each Python worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import os
import sys
import types
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ..functions.shipping import ship_with_tasks

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words a worker remembers, and the bytes of the longest; a full memory is emptied and refilled.
MEMORY, LONGEST = 1_000_000, 64
#: A token always ends between a letter and ASCII punctuation, so a space may go there.
PART_END = r"([a-z])([!-/:-@\[-`{-~])"


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the word-level tokenizer in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def worker_memory(name: str, make):
    """``make()``'s value, kept in this Python process for its later tasks."""
    kept = sys.modules.setdefault("linkscope_worker_memory", types.ModuleType("linkscope_worker_memory"))
    if name not in kept.__dict__:
        kept.__dict__[name] = make()
    return kept.__dict__[name]


class WordEncoder(dict):
    """Encodes UTF-8 texts to little-endian 16-bit ids; maps each word met to its ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids must fit 16 bits")
        self.model = self.tokenizer.model
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # How the byte-level vocabulary spells each UTF-8 byte of a letter.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        every_byte = [*range(0x80, 0x800), *range(0x800, 0xD800, 0x800), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x40000)]
        self.spelling = {b: s for c in map(chr, every_byte) for b, s in zip(c.encode(), spell(c)[0][0])}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()

    def _part(self, part: str) -> bytes:
        """A run of lower-case letters is one pre-token and goes straight to the BPE model."""
        if not part.isalpha() or part != part.lower():
            return self._whole(part)
        if not part.isascii():
            if not unicodedata.is_normalized("NFC", part):
                return self._whole(part)
            part = "".join([self.spelling[b] if b > 127 else chr(b) for b in part.encode()])
        return b"".join([t.id.to_bytes(2, "little") for t in self.model.tokenize(part)])

    def __missing__(self, part: bytes) -> bytes:
        ids = self._part(part.decode())
        if len(part) <= LONGEST:
            self[part] = ids
        return ids

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        if len(self) > MEMORY:
            self.clear()
        lower = pc.ascii_lower(texts.fill_null(""))
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, PART_END, r"\1 \2"))
        words = lists.flatten().dictionary_encode()
        known = pa.array(map(self.__getitem__, words.dictionary.cast(pa.binary()).to_pylist()), pa.large_binary())
        ids = known.take(words.indices)
        # The words' ids lie one after the other in the array's buffer, so a text is a slice of it.
        ends = np.frombuffer(ids.buffers()[1], "<i8")[: len(ids) + 1] if len(ids) else np.zeros(1, "<i8")
        data = memoryview(ids.buffers()[2] or b"") if len(ids) else memoryview(b"")
        at = ends[np.asarray(lists.offsets) - lists.offsets[0].as_py()].tolist()
        out = [bytes(data[i:j]) for i, j in zip(at, at[1:])]
        for s in self.special:
            for i in np.flatnonzero(np.asarray(pc.match_substring(lower, s))):
                out[i] = self._whole(texts[int(i)].as_py())
        return out


def slices(batch: pa.RecordBatch, column: int, size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold about ``size`` bytes, or one longer text."""
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), "i8")
    part = np.cumsum(lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for i, j in zip(edges, edges[1:]):
        if j > i:
            yield batch.slice(i, j - i)


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """For (key, text) batches inside a task: runs of keys with their texts' ids."""
    encoder = worker_memory(f"words {path}", lambda: WordEncoder(path))
    for batch in batches:
        for rows in slices(batch, 1):
            yield rows.column(0), encoder.encode(rows.column(1))


ship_with_tasks(__name__)
