"""Removal of repeated lines, including those that differ by one word.

Equal lines are found by hash. Of the rest, a line's deletion neighbourhood holds the hashes of
its words with any one left out: lines one edit apart share one of these. Only lines that share
their first or second half with another can be so close, so only they emit their neighbourhood.
The earliest line of each group of equals or neighbours stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from usagelens.llm.batches import small_batches
from usagelens.llm.hashing import FACTOR, mixed, word_hashes
from usagelens.llm.store import written
from usagelens.llm.workers import map_batches

SHORTEST = 8  # words; shorter lines are only removed if they are equal
CHARS_AT_ONCE = 1_000_000
SECOND = 0xD1342543DE82EF95  # another odd factor, for the second half of a line's identity


class LineHashes:
    """Hashes of all parts of all lines of some texts."""

    def __init__(self, lines: pa.Array):
        self.words, ends = word_hashes(lines)
        self.first, self.last = ends[:-1], ends[1:]
        self.factors = [self._sums(f) for f in (FACTOR, SECOND)]

    def _sums(self, factor: int) -> tuple[np.ndarray, np.ndarray, np.uint64]:
        n = len(self.words) + 1
        powers = np.full(n, factor, np.uint64)
        back = np.full(n, inverse := pow(factor, -1, 1 << 64), np.uint64)
        powers[0] = back[0] = 1
        sums = np.zeros(n, np.uint64)
        np.cumsum(self.words * np.multiply.accumulate(powers)[:-1], out=sums[1:])
        return sums, np.multiply.accumulate(back), np.uint64(inverse)

    def part(self, a: np.ndarray, b: np.ndarray, which: int = 0) -> np.ndarray:
        """Hash of the words from ``a`` up to ``b``."""
        sums, back, _ = self.factors[which]
        return (sums[b] - sums[a]) * back[a]

    def without(self, a: np.ndarray, b: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Hash of the words from ``a`` up to ``b`` without the one at ``i``."""
        sums, back, inverse = self.factors[0]
        return (sums[i] - sums[a] + (sums[b] - sums[i + 1]) * inverse) * back[a]


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines, the text each belongs to, and its number there from 0."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    counts = pc.list_value_length(lists).to_numpy()
    text = np.repeat(np.arange(len(texts)), counts)
    return lists.flatten(), text, np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)


def chosen_lines(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lines of each text (column 1) whose numbers column 2 lists, their texts and numbers."""
    lines, text, number = split_lines(batch.column(1))
    owner = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(2)).to_numpy())
    place = np.searchsorted(text, owner) + batch.column(2).flatten().to_numpy()
    return lines.take(pa.array(place)), owner, number[place].astype(np.int32)


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def identities(docs: DataFrame) -> DataFrame:
    """Every line that has words: its place, 128-bit identity, and keys of its halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, CHARS_AT_ONCE):
            lines, text, number = split_lines(batch.column(1))
            h = LineHashes(lines)
            keep = h.last > h.first
            a, b, text, number = h.first[keep], h.last[keep], text[keep], number[keep]
            n = b - a
            halves = []
            for size in (n, n + 1):  # of the longer line of a pair
                half = size // 2
                halves.append(mixed(h.part(a, a + half) + (2 * size).astype(np.uint64)))
                halves.append(mixed(h.part(b - (size - 1 - half), b) + (2 * size + 1).astype(np.uint64)))
            keys = np.stack(halves, axis=1)
            counts = np.where(n >= SHORTEST, 4, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(number.astype(np.int32)),
                 signed(h.part(a, b)), signed(h.part(a, b, 1)),
                 pa.ListArray.from_arrays(
                     pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)),
                     signed(keys[n >= SHORTEST].ravel()))],
                names=["doc_id", "line", "h1", "h2", "halves"])

    return map_batches(docs, run,
                       "doc_id bigint, line int, h1 bigint, h2 bigint, halves array<bigint>")


def neighbourhoods(docs: DataFrame) -> DataFrame:
    """The deletion neighbourhood of the ``lines`` (numbers) of each text.

    A key of kind ``s`` leaves out the word at one place, so lines that share it differ there
    only. A key of kind ``d`` leaves out any word; it equals the key of kind ``f`` of the line
    that lacks this word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, CHARS_AT_ONCE // 4):
            chosen, owner, number = chosen_lines(batch)
            h = LineHashes(chosen)
            n = h.last - h.first
            line = np.repeat(np.arange(len(chosen)), n)
            i = np.arange(len(h.words))
            rest = h.without(h.first[line], h.last[line], i)
            same_place = mixed(rest + ((i - h.first[line]) * 65_537 + n[line] + 1).astype(np.uint64))
            row = np.concatenate((line, line, np.arange(len(chosen))))
            kind = np.repeat(["s", "d", "f"], [len(line), len(line), len(chosen)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner[row])),
                 pa.array(number[row]), pa.array(kind.tolist(), pa.string()),
                 signed(np.concatenate((same_place, rest, h.part(h.first, h.last))))],
                names=["doc_id", "line", "kind", "key"])

    return map_batches(docs, run, "doc_id bigint, line int, kind string, key bigint")


def one_edit(a: list[str], b: list[str]) -> bool:
    """Whether at most one word is inserted, deleted or replaced between two lists of words."""
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    return abs(len(a) - len(b)) <= 1 and (
        a[same + 1:] == b[same + 1:] or a[same + 1:] == b[same:] or a[same:] == b[same + 1:])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id``, ``line``, and the earlier ``of_doc``, ``of_line``.

    ``docs`` has a unique ``doc_id`` bigint and ``text``. Lines count from 0; earlier means a
    smaller id, then a smaller number. White space between words and the case of A-Z do not
    count; lines without words never repeat.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    here = F.struct("doc_id", "line")
    lines = written(identities(docs), "lines")
    firsts = written(lines.groupBy("h1", "h2").agg(F.min(here).alias("at"), F.first("halves").alias("halves")),
                     "first_lines")
    equal = lines.join(firsts.select("h1", "h2", "at"), ["h1", "h2"]).where(here != F.col("at"))

    halves = firsts.select("at", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    close = (halves.join(shared, "half").select("at.*").distinct()
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")))
    close = written(docs.join(close, "doc_id"), "close_lines")
    keys = written(neighbourhoods(close), "line_neighbourhoods").withColumn("at", here)
    earliest = keys.groupBy(F.when(F.col("kind") == "s", 1).otherwise(0).alias("swap"), "key").agg(
        *[F.min(F.when(F.col("kind") == k, F.col("at"))).alias(k) for k in "sdf"])
    pairs = (keys.withColumn("swap", F.when(F.col("kind") == "s", 1).otherwise(0))
             .join(earliest, ["swap", "key"])
             .withColumn("of", F.expr("CASE kind WHEN 's' THEN s WHEN 'd' THEN f ELSE d END"))
             .where("of < at").select("at", "of").distinct())

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, CHARS_AT_ONCE):
            chosen, owner, number = chosen_lines(batch)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(number), chosen],
                                             names=["doc_id", "line", "words"])

    texts = map_batches(close, take, "doc_id bigint, line int, words string").select(here.alias("at"), "words")
    near = pairs.join(texts, "at").join(texts.toDF("of", "of_words"), "of")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = {c: c + 32 for c in range(65, 91)}
        for batch in batches:
            keep = [one_edit(a.translate(small).split(), b.translate(small).split())
                    for a, b in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True)]
            yield batch.select([0, 1, 2, 3]).filter(pa.array(keep, pa.bool_()))

    schema = "doc_id bigint, line int, of_doc bigint, of_line int"
    near = map_batches(near.select("at.doc_id", "at.line", F.col("of.doc_id").alias("of_doc"),
                                   F.col("of.line").alias("of_line"), "words", "of_words"),
                       confirm, schema)
    near = near.groupBy("doc_id", "line").agg(F.min(F.struct("of_doc", "of_line")).alias("of"))
    return equal.select("doc_id", "line", F.col("at.doc_id").alias("of_doc"),
                        F.col("at.line").alias("of_line")).union(near.select("doc_id", "line", "of.*"))


def cleaned(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines and, last, the number of lines removed.

    Columns are named by their position (``c0``, ``c1``, ...), so that no name of ``docs`` can clash.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    key, text = docs.columns.index("doc_id"), docs.columns.index("text")
    removed = (written(repeated_lines(docs), "repeated_lines").groupBy(F.col("doc_id").alias("id"))
               .agg(F.collect_set("line").alias("removed")))
    rows = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    count = f"c{len(rows.columns)}"
    schema = StructType([*[StructField(f.name, f.dataType) for f in rows.schema], StructField(count, LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, CHARS_AT_ONCE, text):
            *columns, numbers = batch.columns
            counts = pc.fill_null(pc.list_value_length(numbers), 0).to_numpy()
            changed = counts > 0
            texts = []
            for i in np.flatnonzero(changed).tolist():
                lines = columns[text][i].as_py().split("\n")
                keep = np.ones(len(lines), bool)
                keep[numbers[i].values.to_numpy()] = False
                texts.append("\n".join(compress(lines, keep)))
            columns[text] = pc.replace_with_mask(columns[text], pa.array(changed), pa.array(texts, columns[text].type))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.astype(np.int64))], names=schema.names)

    return map_batches(rows.join(removed, F.col(f"c{key}") == F.col("id"), "left").drop("id"), run, schema)


def deduplicate(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, number of removed lines (``n_removed``) and remaining ``text``.

    A text of which all lines are repeated becomes empty, and NULL stays NULL.
    """
    return cleaned(docs.select("doc_id", "text")).select(
        F.col("c0").alias("doc_id"), F.col("c2").alias("n_removed"), F.col("c1").alias("text"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs``, with all its columns, without repeated lines; texts of which nothing else is left go.

    Texts that were blank before stay, and NULL stays NULL.
    """
    rows, size = cleaned(docs), len(docs.columns)
    text = f"c{docs.columns.index('text')}"
    return rows.where(f"c{size} = 0 OR {text} RLIKE '\\\\S'").drop(f"c{size}").toDF(*docs.columns)
