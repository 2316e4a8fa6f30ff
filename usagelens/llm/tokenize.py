"""SentencePiece encoding and decoding: Viterbi over an Aho-Corasick automaton.

A text is cut before words and punctuation, where no piece continues. Within a word one pass of the
automaton reports all pieces that end at each character; each relaxes the best score of that
position. Characters without a piece become their UTF-8 byte pieces, so every text can be
restored exactly. Frequent words are kept in a bounded table per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from usagelens.llm.batches import small_batches
from usagelens.llm.lattice import NO_PIECE, Lattice, blocks
from usagelens.llm.vocabulary import Vocabulary, shared
from usagelens.llm.workers import map_batches

KEPT_WORDS = 300_000  # words a worker remembers before it starts afresh
CHARS_AT_ONCE = 2_000_000  # texts are encoded in groups of about this length
UNKNOWN_PENALTY = 10.0


class Encoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids: dict[str, bytes] = {}  # a word with its leading spaces: its ids as int32
        self.scores = np.array([*vocabulary.scores, min(vocabulary.scores) - UNKNOWN_PENALTY])
        marks = re.escape("".join(sorted(vocabulary.marks)))
        # Line breaks part pieces too, unless the vocabulary has one that holds them.
        end = "" if any("\n" in p for p in vocabulary.surfaces) else "\n"
        self.words = re.compile(
            f" *[{marks}]*[^{marks} {end}]+| *[{marks}]+| +|\n").findall
        self.surface_bytes = [p.encode() for p in vocabulary.surfaces]
        for b, i in enumerate(vocabulary.byte_ids):
            self.surface_bytes[i] = bytes([b])

    def learn(self, words: list[str]) -> None:
        """Find the best segmentation of every word that is not known yet."""
        for block in blocks(words):
            lattice = Lattice(self.vocabulary, block)
            arcs, counts = lattice.best_paths(self.scores)
            ids = lattice.piece[arcs].astype(np.int32)
            if (bare := ids == NO_PIECE).any():  # their UTF-8 bytes take the place of a piece
                text = "\0".join(block)
                spelled = [[self.vocabulary.byte_ids[b] for b in text[i].encode()]
                           for i in lattice.source[arcs[bare]]]
                sizes = np.ones(len(ids), np.int64)
                sizes[bare] = [len(x) for x in spelled]
                owner = np.repeat(np.arange(len(block)), counts)
                counts = np.bincount(owner, sizes, len(block)).astype(np.int64)
                ids, bare = np.repeat(ids, sizes), np.repeat(bare, sizes)
                ids[bare] = [i for x in spelled for i in x]
            flat, ends = ids.tobytes(), (np.cumsum(counts) * 4).tolist()
            self.ids.update(zip(block, map(flat.__getitem__, map(slice, [0, *ends], ends)),
                                strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as int32 bytes; as the format asks, a space is put before it."""
        if len(self.ids) > KEPT_WORDS:
            self.ids.clear()
        words = [self.words(" " + t) if t else [] for t in texts]
        self.learn(list(set().union(*words).difference(self.ids)))
        return [b"".join(map(self.ids.__getitem__, w)) for w in words]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that :meth:`encode` was given."""
        return b"".join(map(self.surface_bytes.__getitem__, ids)).decode()[1:]


_ENCODERS: dict[int, Encoder] = {}


def encoder(vocabulary: Vocabulary) -> Encoder:
    """The worker's encoder for ``vocabulary``."""
    v = shared(vocabulary)
    if id(v) not in _ENCODERS:
        _ENCODERS[id(v)] = Encoder(v)
    return _ENCODERS[id(v)]


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """Token ids of every whole text, and whether decoding them gives the text back.

    Returns ``key``, ``n_tokens`` bigint, ``token_ids`` array<int> and ``restored`` boolean.
    A NULL text has NULL in all three; an empty text has no tokens. Repeated rows and keys stay
    as they are; other columns are not read.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary)
        for batch in small_batches(batches, CHARS_AT_ONCE):
            texts = batch.column(1).to_pylist()
            found = iter(enc.encode([t for t in texts if t is not None]))
            ids = [None if t is None else next(found) for t in texts]
            restored = [None if t is None else enc.decode(memoryview(i).cast("i")) == t
                        for t, i in zip(texts, ids, strict=True)]
            sizes = np.array([len(x or b"") // 4 for x in ids], dtype=np.int64)
            null = np.array([x is None for x in ids], dtype=bool)
            flat = np.frombuffer(b"".join(x for x in ids if x), dtype=np.int32)
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32),
                               mask=np.append(null, False))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, mask=null),
                 pa.ListArray.from_arrays(offsets, pa.array(flat)), pa.array(restored, pa.bool_())],
                names=["key", "n_tokens", "token_ids", "restored"])

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    out = map_batches(
        rows, run, f"key {key_type}, n_tokens bigint, token_ids array<int>, restored boolean")
    return out.withColumnRenamed("key", key)


def decode(tokens: DataFrame, vocabulary: Vocabulary, key: str = "doc_id",
           ids: str = "token_ids") -> DataFrame:
    """The text of every list of token ids, as ``key`` and ``text``; NULL stays NULL."""
    key_type = tokens.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary)
        for batch in batches:
            texts = [None if x is None else enc.decode(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string())], names=["key", "text"])

    rows = tokens.select(tokens[key].alias("key"), tokens[ids].alias("ids"))
    out = map_batches(rows, run, f"key {key_type}, text string")
    return out.withColumnRenamed("key", key)
