"""Similarity join of texts by the Jaccard index of their word shingles.

Shingles are put in a global order, rare ones first. Two similar sets must share one of the first
few of that order, so only those are joined. Length, position and a profile of the rest rule out
most pairs before the texts themselves are compared.

The few texts of a rare shingle are paired with each other while the index is built, so it is
shuffled only once. For frequent shingles, large groups of near copies would give a pair for every
two members. Instead the texts of each are compared with a few from its largest component, as long as
that leaves far fewer pairs. Only texts that are still in different components are
then paired.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.batches import small_batches
from usagelens.llm.components import components
from usagelens.llm.hashing import shingle_sets
from usagelens.llm.store import written
from usagelens.llm.workers import map_batches

COUNTERS = 1 << 20  # of the frequency sketch: 4 MB, whatever the corpus
BLOCKS = 64
PROFILE = 16  # longs; their bits mark the hash classes of a set's shingles
FEW = 8  # texts of a shingle that are all paired with each other at once
HUBS = 8  # texts of a shingle's largest component that each of its other texts is compared with
GROWTH = 8  # times as many in each further step, if the last one left so much fewer pairs
CHARS_AT_ONCE = 1_000_000


def frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many texts hold a shingle of each hash class; orders shingles from rare to frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in small_batches(batches, CHARS_AT_ONCE):
            for s in shingle_sets(batch.column(1), width):
                np.add.at(total, s & np.uint64(COUNTERS - 1), 1)
        parts = np.minimum(total, np.iinfo(np.int32).max).astype(np.int32).reshape(BLOCKS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BLOCKS), pa.int32()), pa.array([p.tobytes() for p in parts])],
            names=["block", "counts"])

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(COUNTERS // BLOCKS, np.int64)
        for batch in parts:
            for b, c in zip(*batch.columns, strict=True):
                block = b
                total += np.frombuffer(c.as_buffer(), np.int32)
        total = np.minimum(total, np.iinfo(np.int32).max).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([block.as_py()], pa.int32()),
                                          pa.array([total.tobytes()])], names=["block", "counts"])

    schema = "block int, counts binary"
    sums = map_batches(docs.select("doc_id", "text"), count, schema).groupBy("block").applyInArrow(
        add, schema)
    found = np.zeros((BLOCKS, COUNTERS // BLOCKS), np.int32)
    for block, counts in sums.collect():  # 64 blocks of 64 kB
        found[block] = np.frombuffer(counts, np.int32)
    return found.ravel()


def signatures(docs: DataFrame, width: int, percent: int, order: np.ndarray) -> DataFrame:
    """Per text: size and digest of its set, its first shingles in global order, and a profile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, CHARS_AT_ONCE):
            sets = shingle_sets(batch.column(1), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            prefixes, digests, profiles = [], [], []
            for s, n in zip(sets, sizes.tolist(), strict=True):
                k = n - -(-percent * n // 100) + 1 if n else 0
                rank = order[s & np.uint64(COUNTERS - 1)]
                first = np.lexsort((s, rank))[:k] if k < n else np.argsort(rank, kind="stable")
                prefixes.append(s[first].view(np.int64))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                bits = np.zeros(64 * PROFILE, bool)
                bits[(s >> np.uint64(40)) % np.uint64(64 * PROFILE)] = True
                profiles.append(np.packbits(bits).view(np.int64))
            ends = np.concatenate(([0], np.cumsum([len(p) for p in prefixes])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(np.concatenate([*prefixes, np.zeros(0, np.int64)]))),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(len(sets) + 1) * PROFILE, pa.int32()),
                     pa.array(np.concatenate([*profiles, np.zeros(0, np.int64)])))],
                names=["doc_id", "n", "digest", "first", "profile"])

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id bigint, n bigint, digest binary, first array<bigint>, profile array<bigint>")


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose texts are similar enough, each compared once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, CHARS_AT_ONCE, 2):
            keep = []
            left, right = (shingle_sets(batch.column(c), width) for c in (2, 3))
            for x, y in zip(left, right, strict=True):
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = written(docs.join(ids, "doc_id", "left_semi"), "jaccard_texts")
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b"))
    return map_batches(both, run, "a bigint, b bigint")


def profiles_allow(percent: int) -> str:
    """Whether two profiles leave room for the needed overlap (suffix filter).

    A class that only one set has holds at least one shingle that the other lacks.
    """
    def lacking(x: str, y: str) -> str:
        return "(" + " + ".join(f"bit_count(get({x}, {k}) & ~get({y}, {k}))" for k in range(PROFILE)) + ")"

    return (f"{100 + percent} * (n - {lacking('profile', 'profile_b')}) >= {percent} * (n + n_b) AND "
            f"{100 + percent} * (n_b - {lacking('profile_b', 'profile')}) >= {percent} * (n + n_b)")


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct ``pairs`` (a, b) whose profiles leave room for the needed overlap."""
    side = sets.select("doc_id", "n", "profile")
    return (pairs.distinct().join(side.toDF("a", "n", "profile"), "a")
            .join(side.toDF("b", "n_b", "profile_b"), "b")
            .where(profiles_allow(percent)).select("a", "b"))


def shared_shingles(sets: DataFrame, room: str) -> DataFrame:
    """The first shingles of ``sets`` that several texts share: one row per shingle and text.

    ``texts`` counts a shingle's texts. If they are few, ``partners`` holds those of larger id
    that ``room`` allows, and texts without any are left out; otherwise it is empty.
    """
    by_id = Window.partitionBy("shingle").orderBy("doc_id")
    everywhere = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = F.collect_list(F.struct("doc_id", "n", "i")).over(by_id.rowsBetween(1, FEW - 1))
    allowed = room.replace("n_b", "x.n").replace("i_b", "x.i")
    return (sets.select("doc_id", "n", F.posexplode("first").alias("i", "shingle"))
            .withColumn("texts", F.count("*").over(everywhere)).where("texts > 1")
            .withColumn("later", later)
            .withColumn("partners", F.expr(f"transform(filter(later, x -> texts <= {FEW} AND {allowed}), x -> x.doc_id)"))
            .where(f"texts > {FEW} OR size(partners) > 0").drop("later"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard index of at least ``percent`` / 100.

    Returns one row per row of ``docs`` (doc_id bigint, text): ``doc_id``, ``n_shingles`` (the
    number of distinct shingles of ``width`` words; a shorter text is one) and ``component_id``,
    the smallest id reachable by links. NULL texts and texts without words link with nothing.
    Ids must be unique and not NULL; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = written(signatures(docs, width, percent, frequencies(docs, width)), "jaccard_sets")
    # Equal sets: one text stands for all of them.
    copies = written(found.where("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("a"), F.count("*").alias("texts")), "jaccard_copies")
    # Mostly few, so that the sets need no shuffle to leave these out.
    repeats = written(found.select("doc_id", "digest").join(copies.where("texts > 1"), "digest").where(
        "doc_id > a").select("doc_id"), "jaccard_repeats")

    # Sizes must be alike, and enough must follow the shared shingle, for the needed overlap.
    room = (f"100 * least(n, n_b) >= {percent} * greatest(n, n_b) AND "
            f"{100 + percent} * least(n - i, n_b - i_b) >= {percent} * (n + n_b)")
    index = written(shared_shingles(
        found.where("n > 0").join(repeats, "doc_id", "left_anti"), room), "jaccard_index")
    # Only these can have links; all later steps read their texts and profiles alone.
    ids = written(index.select(F.explode(F.concat(F.array("doc_id"), "partners")).alias("doc_id")).distinct(),
                  "jaccard_ids")
    sets = written(found.select("doc_id", "n", "profile").join(ids, "doc_id", "left_semi"), "jaccard_profiles")
    docs = written(docs.join(ids, "doc_id", "left_semi"), "jaccard_candidates")

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b"))

    def still_open(entries: DataFrame, group: DataFrame) -> DataFrame:
        """Those ``entries`` whose shingle's texts are in several components, with the largest of these.

        Components only merge, so a shingle that is left out once need not be looked at again.
        """
        placed = entries.select("doc_id", "n", "i", "shingle").join(group.toDF("doc_id", "component"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        several = placed.groupBy("shingle", "component").agg(
            F.count("*").alias("texts"), F.min("i").alias("i")).groupBy(
            "shingle").agg(
                F.sum("texts").alias("texts"), F.sum(F.expr("texts * texts")).alias("inside"),
                F.max_by("component", F.struct("texts", -F.col("i"), F.xxhash64(
                    "component", F.pmod("shingle", F.lit(HUBS))))).alias("main")).where("texts * texts > inside")
        pairs_each = F.expr("(texts * texts - inside) / texts / 2").alias("pairs_each")
        return written(placed.join(several.select("shingle", "main", pairs_each), "shingle"),
                       "jaccard_open")

    def pairs_left(entries: DataFrame) -> float:
        return entries.agg(F.sum("pairs_each")).first()[0] or 0

    links = docs.sparkSession.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))
    compared, group = links, links.toDF("id", "component")
    enough, step = copies.count(), 0
    placed = still_open(index.where(f"texts > {FEW}"), group)
    before, left = float("inf"), pairs_left(placed)
    while enough < left < before / GROWTH:
        # A few texts of each shingle's largest component against those in the others. Where a
        # shingle comes early, few rarer ones precede it: such texts have the least of their own
        # and are similar to the most others.
        hubs = placed.where("component = main").groupBy(
            "shingle", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS * GROWTH ** step)).alias("slot")).agg(F.min_by(
                F.struct(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("i").alias("i_b")),
                F.struct("i", F.xxhash64("doc_id", F.lit(step)))).alias("hub"))
        pairs = ordered(placed.where("component <> main").join(
            hubs.select("shingle", "hub.*"), "shingle").where(room))
        pairs = written(plausible(pairs, sets, percent).join(compared, ["a", "b"], "left_anti"),
                        "jaccard_pairs")
        new = written(verified(pairs, docs, width, percent), "jaccard_links")
        compared, links = compared.union(pairs), links.union(new)
        group = components(links)
        placed, step = still_open(placed, group), step + 1
        before, left = left, pairs_left(placed)
    # A few thousand texts of one shingle are little data but many pairs, so the number of tasks is
    # fixed. Those of its largest component are not compared with each other.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.join(sets.select("doc_id", "profile"), "doc_id").repartition(tasks, "shingle")
    other = placed.select("shingle", F.col("doc_id").alias("b"), F.col("n").alias("n_b"),
                          F.col("i").alias("i_b"), F.col("component").alias("component_b"),
                          F.col("profile").alias("profile_b"))
    rest = ordered(placed.where("component <> main").join(other, "shingle").where(
        f"component <> component_b AND (component_b = main OR doc_id < b) AND {room} AND {profiles_allow(percent)}"))
    apart = (index.select(F.col("doc_id").alias("a"), F.explode("partners").alias("b")).distinct()
             .join(group.toDF("a", "component"), "a", "left").join(group.toDF("b", "component_b"), "b", "left")
             .where("coalesce(component, a) <> coalesce(component_b, b)").select("a", "b"))
    rest = written(rest.union(plausible(apart, sets, percent)).distinct().join(compared, ["a", "b"], "left_anti"),
                   "jaccard_pairs")
    new = written(verified(rest, docs, width, percent), "jaccard_links")
    if not new.isEmpty():
        group = components(links.union(new))
    group = group.toDF("a", "component")
    copies = copies.join(group, "a", "left").select(
        "digest", F.coalesce("component", "a").alias("component"))
    return found.select("doc_id", "n", "digest").join(copies, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"))
