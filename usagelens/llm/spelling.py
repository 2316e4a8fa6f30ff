"""Grouping spelling variants: words that are one edit apart, found through trie nodes.

All words go into two tries, one over their letters and one over their letters reversed. A word
with a position skipped is then a pair of numbers: the node of what stands before it and the node of
what stands after it. Words that meet in such a pair differ in that letter alone; a word whose own
parts meet there, with nothing skipped, lacks the letter. As nodes stand for exact texts, so do
pairs, and no candidate needs a check.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.store import written
from usagelens.llm.workers import map_batches

LETTER = "[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_RATIO = 10  # a word's form occurs at least so many times as often
# Words that begin alike meet in one task, which numbers the nodes below that beginning. Nodes above
# it need no meeting: up to three code points, of 21 bits each, are a number of their own.
SHARED_LETTERS = 4
CODE_POINT_BITS = 21
TASK_BITS = 40  # a task may number as many nodes

# How a word belongs to a pair: with a letter skipped, the same where that letter ends a run of equal
# ones (skipping any of a run gives the same text, so only the last counts), or with nothing skipped.
SKIPPED, LAST_SKIPPED, WHOLE = 0, 1, 2


def words_of(text: Column, least: int = LEAST_LETTERS) -> Column:
    """A text's unbroken runs of at least ``least`` letters, with A-Z lower-cased; none for NULL."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTER}{{{least},}}"), F.lit(0))
    return F.transform(F.coalesce(runs, F.array().cast("array<string>")),
                       lambda w: F.translate(w, ascii_uppercase, ascii_lowercase))


def with_trie_nodes(words: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the trie nodes on the way of each ``text``, from the root (0) to the last that it shares.

    The words arrive sorted, so each shares its deepest node with the word before or after it, and a
    task only remembers the way of one word. Nodes of one word alone can't be part of a pair that
    another word has; only the last word of a batch keeps them.
    """
    columns = words.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << TASK_BITS
        before, way = "", [0]
        for batch in batches:
            ways, deepest = [], 0
            for word in batch["_text"].to_pylist():
                shared = len(commonprefix((before, word)))
                if ways:
                    ways[-1] = way[:max(shared, deepest, SHARED_LETTERS - 1) + 1]
                way, deepest, before = way[:shared + 1], shared, word
                for depth in range(shared, len(word)):
                    if depth + 1 < SHARED_LETTERS:
                        way.append(way[-1] << CODE_POINT_BITS | ord(word[depth]))
                    else:
                        made += 1
                        way.append(-made)
                ways.append(way)
            yield pa.record_batch([*(batch[c] for c in columns), pa.array(ways, pa.list_(pa.int64()))],
                                  names=[*columns, name])

    alike = words.withColumn("_text", text).repartition(F.left("_text", F.lit(SHARED_LETTERS)))
    schema = ", ".join(f"{c} {kind}" for c, kind in [*words.dtypes, (name, "array<bigint>")])
    return map_batches(alike.sortWithinPartitions("_text"), run, schema)


def near_words(counts: DataFrame) -> DataFrame:
    """Every word of ``counts`` (``word``, unique, and ``n``) with ``n_near``, its number of words
    one edit away, and ``best``, the most frequent of these as (-n, word)."""
    ways = with_trie_nodes(with_trie_nodes(counts, F.col("word"), "front"), F.reverse("word"), "back")
    ways = ways.withColumn("letters", F.split("word", ""))
    length = F.size("letters")

    def pair(place: Column, skipped: int, how: Column) -> Column:
        return F.struct(F.get("front", place).alias("front"),
                        F.get("back", length - place - skipped).alias("back"), how.alias("how"))

    skips = F.transform(F.sequence(F.lit(0), length - 1), lambda i: pair(i, 1, F.when(
        F.get("letters", i) == F.get("letters", i + 1), SKIPPED).otherwise(LAST_SKIPPED)))
    wholes = F.transform(F.sequence(F.lit(0), length), lambda i: pair(i, 0, F.lit(WHOLE)))
    both = F.filter(F.concat(skips, wholes), lambda p: p["front"].isNotNull() & p["back"].isNotNull())
    pairs = ways.where("word <> ''").select("word", "n", F.explode(both).alias("pair"))
    # A pair and the skipped letter make one word, so a pair meets no more words than there are letters.
    met = (pairs.groupBy("pair.front", "pair.back").agg(F.collect_list(F.struct(
        (-F.col("n")).alias("less"), "word", "pair.how")).alias("met")).where(F.size("met") > 1))

    def near(one: Column) -> Column:
        return F.filter("met", lambda other: (one["word"] != other["word"]) & F.when(
            one["how"] == WHOLE, other["how"] == LAST_SKIPPED).when(
            other["how"] == WHOLE, one["how"] == LAST_SKIPPED).otherwise(True))

    found = met.select(F.explode(F.transform("met", lambda one: F.struct(
        one["word"].alias("word"), near(one).alias("near")))).alias("one")).select(
        "one.word", F.size("one.near").alias("n_near"),
        F.array_min(F.transform("one.near", lambda o: F.struct(o["less"], o["word"]))).alias("best"))
    none = counts.select("word", F.lit(0).alias("n_near"), F.lit(None).cast(found.schema["best"].dataType)
                         .alias("best"), "n")
    return (found.withColumn("n", F.lit(None).cast("bigint")).unionByName(none).groupBy("word")
            .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def group_variants(words: DataFrame) -> DataFrame:
    """Words and their more frequent spellings, from a table with a row per occurrence (``word``).

    Takes words of at least seven letters that occur at least twice. Two words are near if exactly
    one inserted, deleted or replaced letter separates them. A word's ``form`` is its near word with
    the most occurrences (ties: the smallest), if these are at least ten times its own.

    Returns ``word``, ``form`` (NULL if it has none), ``root`` (the last form reached by following
    forms, or the word itself), ``n`` occurrences, ``n_near`` near words and ``form_n``, the form's
    occurrences. NULL and short words are left out; other columns are ignored.
    """
    counts = (words.select(F.col("word").cast("string").alias("word"))
              .where(F.length("word") >= LEAST_LETTERS)
              .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))
    near = near_words(written(counts, "word_counts"))
    chosen = -F.col("best.less") >= FORM_RATIO * F.col("n")
    forms = written(near.select("word", F.when(chosen, F.col("best.word")).alias("form"), "n", "n_near",
                                F.when(chosen, -F.col("best.less")).alias("form_n")), "word_forms")
    # Every form is far more frequent than its word, so the ways are short and never circular.
    following = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = following.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(following.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"),
            F.col("further").isNotNull().alias("moved")), "word_roots")
        following = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(following, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
