"""Benchmark decontamination: passages found by edit distance.

An item is cut into one piece more than it may have edits, so every copy within the bound holds
at least one piece unchanged, wherever its edits lie. The pieces are looked up at every word of a
text. Where one is found, the words around it must include enough of the item's own; what is left
is confirmed by its exact edit distance, counted in words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from usagelens.llm.batches import small_batches
from usagelens.llm.hashing import mixed, word_hashes
from usagelens.llm.workers import map_batches

EDITS = 0.2  # of an item's words that may be inserted, deleted or replaced
SHORTEST = 5  # words; a shorter item is no passage
ITEMS_AT_ONCE = 20_000  # items that a task holds at a time
CHARS_AT_ONCE = 1_000_000
WORDS_AT_ONCE = 2_000_000  # words around pieces that are looked at together
END = np.uint64(0)  # stands after a text's last word


@dataclass(frozen=True)
class Pieces:
    """All pieces of one length: their sorted hashes, and the item and place each comes from."""

    length: int
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Passages:
    """A block of benchmark items, ready to be searched for."""

    ids: np.ndarray
    words: list[np.ndarray]
    lengths: np.ndarray
    edits: np.ndarray  # allowed per item
    own: np.ndarray  # hash classes of each item's words, for all items together
    pieces: list[Pieces]


def runs_of(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on."""
    found = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length):
        found = mixed(found + words[i:i + len(found)])
    return found


def spread(counts: np.ndarray) -> np.ndarray:
    """The numbers from 0 up to each count, in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def owned(words: np.ndarray, items: np.ndarray, classes: int) -> np.ndarray:
    """The hash class of each word as one of its item."""
    salt = mixed(items.astype(np.uint64) + np.uint64(1))
    return (mixed(words ^ salt) & np.uint64(classes - 1)).astype(np.int64)


def with_ends(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with ``END`` after each, and where each text begins."""
    words, first = word_hashes(column)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def prepare(ids: list[int], texts: list[str]) -> Passages:
    """Index a block of items by their pieces."""
    words, first = with_ends(pa.array(texts, pa.string()))
    lengths = np.diff(first) - 1
    edits = (EDITS * lengths).astype(np.int64)
    own = np.zeros(1 << max(16, (8 * len(words)).bit_length()), bool)
    own[owned(words, np.repeat(np.arange(len(lengths)), lengths + 1), len(own))] = True
    size, pieces = lengths // (edits + 1), []
    for length in np.unique(size[lengths >= SHORTEST]).tolist():
        inside = np.flatnonzero((size == length) & (lengths >= SHORTEST))
        items = np.repeat(inside, edits[inside] + 1)
        places = spread(edits[inside] + 1) * length
        keys = runs_of(words, length)[first[items] + places]
        order = np.argsort(keys, kind="stable")
        pieces.append(Pieces(length, keys[order], items[order], places[order]))
    parts = [words[a:a + n] for a, n in zip(first[:-1], lengths, strict=True)]
    return Passages(np.array(ids, np.int64), parts, lengths, edits, own, pieces)


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (bit-parallel, one step a word)."""
    places: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item.tolist()):
        places[w] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, now = full, 0, len(item)
    best = now
    for w in text.tolist():
        equal = places.get(w, 0)
        diagonal = (((equal & more) + more) ^ more) | equal | less
        up, down = less | (~(diagonal | more) & full), more & diagonal
        now += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | (~(diagonal | up) & full), up & diagonal
        best = min(best, now)
    return best


def candidates(words: np.ndarray, first: np.ndarray, passages: Passages) -> np.ndarray:
    """Text, item, and where the item would begin, of all places that may hold one; sorted."""
    found = [np.zeros((3, 0), np.int64)]
    for pieces in passages.pieces:
        keys = runs_of(words, pieces.length)
        low = np.searchsorted(pieces.keys, keys, side="left")
        at = np.flatnonzero(pieces.keys[np.minimum(low, len(pieces.keys) - 1)] == keys)
        low = low[at]
        ends = np.cumsum(np.searchsorted(pieces.keys, keys[at], side="right") - low)
        done = 0
        while done < len(at):
            # So many places at once that the words around them fit into memory.
            before = ends[done - 1] if done else 0
            most = max(1, WORDS_AT_ONCE // int(2 * passages.lengths.max()))
            stop = max(done + 1, int(np.searchsorted(ends, before + most, side="right")))
            count = np.diff(ends[done:stop], prepend=before)
            piece = np.repeat(low[done:stop], count) + spread(count)
            place, items = np.repeat(at[done:stop], count), pieces.items[piece]
            texts = np.searchsorted(first, place, side="right") - 1
            rows = np.stack((texts, items, place - pieces.places[piece]))
            found.append(rows[:, holds_enough(words, first, rows, passages)])
            done = stop
    return np.unique(np.concatenate(found, axis=1), axis=1)


def holds_enough(words: np.ndarray, first: np.ndarray, rows: np.ndarray,
                 passages: Passages) -> np.ndarray:
    """Whether the words around each candidate include as many of the item's as a copy must."""
    texts, items, starts = rows
    n, edits = passages.lengths[items], passages.edits[items]
    begin = np.maximum(starts - edits, first[texts])
    size = np.minimum(starts + n + edits, first[texts + 1] - 1) - begin
    around = words[np.repeat(begin, size) + spread(size)]
    own = passages.own[owned(around, np.repeat(items, size), len(passages.own))]
    sums = np.concatenate(([0], np.cumsum(own)))
    ends = np.cumsum(size)
    return sums[ends] - sums[ends - size] >= n - edits


def leaks_in(column: pa.Array, passages: Passages) -> Iterator[tuple[int, int, int]]:
    """Text, item and edits of every item that stands in one of the texts."""
    words, first = with_ends(column)
    lengths = passages.lengths
    # Windows of one item that begin close together lie in one stretch of text.
    stretches: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
    for text, item, start in candidates(words, first, passages).T.tolist():
        found = stretches[text, item]
        if found and start - found[-1][1] <= lengths[item]:
            found[-1][1] = start
        else:
            found.append([start, start])
    for (text, item), found in stretches.items():
        n = int(lengths[item])
        spare = int(passages.edits[item])
        edits = min(edit_distance(passages.words[item], words[
            max(a - spare, first[text]):min(b + n + spare, first[text + 1] - 1)]) for a, b in found)
        if edits <= spare:
            yield text, int(passages.ids[item]), edits


def find(docs: DataFrame, items: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Every benchmark item that stands in a document with at most ``EDITS`` of its words edited.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns
    ``doc_id``, ``item_id`` and ``edits``, one row per row of ``docs`` and item found. White space
    and the case of A-Z do not count. NULL texts, and items of fewer than ``SHORTEST`` words,
    match nothing. The items are taken in blocks, each searched for in all documents.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    schema = f"doc_id {key}, item_id bigint, edits int"

    def search(passages: Passages) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, CHARS_AT_ONCE):
                found = list(leaks_in(batch.column(1), passages))
                text, item, edits = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(edits, pa.int32())], names=["doc_id", "item_id", "edits"])

        return map_batches(rows, run, schema)

    found, ids, texts = None, [], []
    for row in items.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == items_at_once:
            part = search(prepare(ids, texts))
            found, ids, texts = part if found is None else found.union(part), [], []
    if ids or found is None:
        part = search(prepare(ids, texts))
        found = part if found is None else found.union(part)
    return found
