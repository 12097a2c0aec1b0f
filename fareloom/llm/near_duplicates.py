"""Near-duplicate texts: MinHash tables with tensored keys, verified on full shingle sets.

A text is the set of its distinct word shingles.  Instead of computing separate
hashes for every table, two small collections of hash groups are computed and each
pair of groups, one from either collection, forms one table key: 2 x 6 groups give
36 tables for a third of the hashes.

Texts with equal sets are merged first.  In each table bucket every member is first
compared with two members only, those with the smallest and the largest id: each text is checked
against its likeliest partner, then against every partner that is still in another
component.  Large buckets that still hold several components are then compared with
their central member, which joins copies edited independently of each other.  At last
every two texts that share a bucket but no component are compared, first by sketches of
4,096 bits.  A group that hangs together is so joined before its pairs are formed; only
texts that meet, look alike and are not linked cost a check for each pair.  A link
counts only if the full sets reach the wanted similarity.

Two texts that share no bucket are not compared.  For a pair at 85% similarity the chance of that is 0.09%, at
80% it is 0.44%, and it falls quickly above.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.components import connected_components
from fareloom.llm.storage import small_side, stored
from fareloom.llm.text import Words, mixed, slices, whole_windows, window_hashes, words_of
from fareloom.sources.tables import read_table

GROUPS = 6
HASHES_PER_GROUP = 2
N_HASHES = 2 * GROUPS * HASHES_PER_GROUP
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SMALL_BUCKET = 32
SKETCH_BITS = 4096
FIRST_BITS = 1024
"""Bits of a sketch that are compared for every pair of a bucket; the rest only where these agree."""

ROW_SHIFT = np.uint64(54)
ELEMENT = np.uint64(2**54 - 1)
SKETCH_MULTIPLIERS = np.random.default_rng(8).integers(1, 2**63, SKETCH_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, size: int) -> np.ndarray:
    """Sorted distinct ``row << 54 | shingle`` of all texts; a shorter text is one shingle."""
    counts = np.diff(words.bounds)
    starts = np.flatnonzero(whole_windows(words.bounds, size))
    rows = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0)).astype(np.uint64)
    keys = [rows << ROW_SHIFT | window_hashes(words.hashes, size)[starts] >> np.uint64(10)]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes = window_hashes(words.hashes, n)[words.bounds[short]]
            keys.append(short.astype(np.uint64) << ROW_SHIFT | hashes >> np.uint64(10))
    return np.unique(np.concatenate(keys))


def signatures(size: int):
    """Task function: set size, two set digests and the minimum hashes of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                keys = shingle_sets(words_of(batch["text"][low:high], fold_case=True), size)
                sizes = np.bincount((keys >> ROW_SHIFT).astype(np.int64), minlength=high - low)
                full = np.flatnonzero(sizes)
                if not len(full):
                    least = np.zeros((0, N_HASHES), np.int32)
                    digests = np.zeros((2, high - low), np.uint64)
                else:
                    first = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    items = mixed(keys & ELEMENT)
                    least = np.stack([np.minimum.reduceat(items * m, first) >> np.uint64(32) for m in MULTIPLIERS], 1)
                    digests = np.zeros((2, high - low), np.uint64)
                    digests[0, full] = np.add.reduceat(items, first)
                    digests[1, full] = np.add.reduceat(mixed(items), first)
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, N_HASHES, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["id"][low:high], pa.array(sizes.astype(np.int64)), pa.array(digests[0].view(np.int64)),
                    pa.array(digests[1].view(np.int64)),
                    pa.ListArray.from_arrays(ends, least.astype(np.uint32).view(np.int32).ravel()),
                ], ["id", "n_shingles", "d1", "d2", "least"])
    return run


def sketches(size: int):
    """Task function: one bit of each of ``SKETCH_BITS`` further minimum hashes, packed into integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                keys = shingle_sets(words_of(batch["text"][low:high], fold_case=True), size)
                first = np.searchsorted(keys, np.arange(high - low, dtype=np.uint64) << ROW_SHIFT)
                items = mixed(keys & ELEMENT)
                bits = np.stack([mixed(np.minimum.reduceat(items * m, first)) & np.uint64(1) for m in SKETCH_MULTIPLIERS], 1)
                packed = np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)
                ends = np.arange(high - low + 1, dtype=np.int32) * (SKETCH_BITS // 64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][low:high], pa.ListArray.from_arrays(ends, packed.ravel())], ["id", "sketch"])
    return run


def packed_sets(size: int):
    """Task function: each text's full shingle set as one binary value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                keys = shingle_sets(words_of(batch["text"][low:high], fold_case=True), size)
                cuts = np.searchsorted(keys, np.arange(high - low + 1, dtype=np.uint64) << ROW_SHIFT)
                items = (keys & ELEMENT)
                sets = [items[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["id"][low:high], pa.array(sets, pa.binary())], ["other", "shingles"])
    return run


def similar(size: int, percent: int):
    """Task function: keep ``(id, other)`` whose sets share ``percent`` of their union at least."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                own = shingle_sets(words_of(part["text"], fold_case=True), size)
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in part["shingles"]]
                theirs = np.concatenate([x | np.uint64(i) << ROW_SHIFT for i, x in enumerate(sets)])
                every = np.sort(np.concatenate([own, theirs]), kind="stable")
                twice = every[1:][every[1:] == every[:-1]]
                rows = high - low
                shared = np.bincount((twice >> ROW_SHIFT).astype(np.int64), minlength=rows)
                union = np.bincount((every >> ROW_SHIFT).astype(np.int64), minlength=rows) - shared
                yield part.select(["id", "other"]).filter(pa.array(100 * shared >= percent * union))
    return run


def table_keys() -> F.Column:
    """One key for each pair of hash groups, the first from one collection and the second from the other."""
    def group(i: int) -> list:
        return [F.col("least")[i * HASHES_PER_GROUP + k] for k in range(HASHES_PER_GROUP)]

    return F.array(*[F.xxhash64(F.lit(i * GROUPS + j), *group(i), *group(GROUPS + j))
                     for i in range(GROUPS) for j in range(GROUPS)])


def enough_agreement(percent: int) -> int:
    """Fewest equal minimum hashes of a pair worth checking: 4.5 standard deviations under the wanted similarity."""
    share = percent / 100
    return math.floor(N_HASHES * share - 4.5 * math.sqrt(N_HASHES * share * (1 - share)))


def equal_hashes(a: str, b: str) -> F.Column:
    """How many minimum hashes two signature columns have in common."""
    return sum((F.col(a)[i] == F.col(b)[i]).cast("int") for i in range(N_HASHES))


def bucket_ends(rows: DataFrame, *more: F.Column) -> DataFrame:
    """The two members of each bucket that all others meet first: the smallest id ``low`` and the largest ``high``.

    A group of alike texts shares many buckets.  As the same few members are the ends of most of them,
    each text of the group has few partners, however large the group is.
    """
    return rows.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), *more).where("low < high")


def candidate_pairs(distinct: DataFrame, percent: int) -> DataFrame:
    """``(id, other, agreement)``: texts and their buckets' two ends whose signatures agree well enough."""
    rows = distinct.select("id", F.explode(table_keys()).alias("key"))
    met = rows.join(bucket_ends(rows), "key").select("id", F.explode(F.array("low", "high")).alias("other")) \
        .where("id <> other").distinct()
    theirs = distinct.select(F.col("id").alias("other"), F.col("least").alias("least_other"))
    return met.join(distinct, "id").join(theirs, "other") \
        .select("id", "other", equal_hashes("least", "least_other").alias("agreement")) \
        .where(F.col("agreement") >= enough_agreement(percent))


def with_component(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Add each text's component; a text without links is its own."""
    side = small_side(known, F.lit(32)).select(F.col("node").alias("id"), "component")
    return rows.join(side, "id", "left").withColumn("component", F.coalesce("component", "id"))


def still_mixed(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with the bucket's number of members."""
    buckets = members.groupBy("key").agg(F.min("component").alias("c1"), F.max("component").alias("c2"),
                                         F.count("*").alias("n")).where("c1 < c2").select("key", "n")
    return members.join(buckets, "key")


def unmet_members(distinct: DataFrame, known: DataFrame) -> DataFrame:
    """``(key, id)`` of buckets with several components, without the two ends that all others have met."""
    rows = with_component(distinct, known).select("id", "component", F.explode(table_keys()).alias("key"))
    buckets = bucket_ends(rows, F.count("*").alias("n"), F.min("component").alias("c1"), F.max("component").alias("c2")) \
        .where("n > 3 and c1 < c2").select("key", "low", "high")
    return rows.join(buckets, "key").where("id <> low and id <> high").select("key", "id")


def differing_bits(other: F.Column) -> F.Column:
    """In how many of the first bits the column ``sketch`` differs from another sketch."""
    return sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(other[i])) for i in range(FIRST_BITS // 64))


def some_sketches(members: DataFrame) -> DataFrame:
    """``(key, sketches)``: the first bits of about eight random members of each bucket, in one row."""
    return members.where(F.pmod(F.xxhash64("key", "id"), F.col("n")) < 8) \
        .groupBy("key").agg(F.collect_list(F.slice("sketch", 1, FIRST_BITS // 64)).alias("sketches"))


def central_members(members: DataFrame) -> DataFrame:
    """``(key, other)``: the member of each bucket whose sketch is nearest to about eight random members'."""
    bits = F.aggregate("sketches", F.lit(0), lambda n, other: n + differing_bits(other))
    return members.join(some_sketches(members), "key").groupBy("key").agg(F.min(F.struct(bits.alias("bits"), "id")).alias("nearest")) \
        .select("key", F.col("nearest.id").alias("other"))


def alike(percent: int) -> F.Column:
    """Whether two sketches differ in few enough bits: up to 4.5 standard deviations over the wanted similarity's."""
    def most(bits: int) -> int:
        share = (1 - percent / 100) / 2
        return math.ceil(bits * share + 4.5 * math.sqrt(bits * share * (1 - share)))

    every = F.zip_with("sketch", "sketch_other", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return (differing_bits(F.col("sketch_other")) <= most(FIRST_BITS)) & (F.aggregate(every, F.lit(0), lambda n, more: n + more) <= most(SKETCH_BITS))


def join_rest(texts: DataFrame, distinct: DataFrame, known: DataFrame, size: int, percent: int) -> DataFrame:
    """Components after every two texts that share a bucket are in one component or have been checked.

    Two texts often share several buckets; only the first of these returns the pair.
    """
    unmet = stored(unmet_members(distinct, known), "unmet-members")
    if unmet.isEmpty():
        return known
    ids = stored(unmet.select("id").distinct(), "unmet-ids")
    sketched = stored(texts.join(small_side(ids, F.lit(16)), "id").repartition("id")
                      .mapInArrow(sketches(size), "id long, sketch array<long>"), "sketches")
    sketched = small_side(sketched, F.lit(16 + SKETCH_BITS // 8))

    large = still_mixed(with_component(unmet, known)).where(F.col("n") > SMALL_BUCKET)
    centres = stored(central_members(large.join(sketched, "id")), "central-members")
    pairs = large.join(centres, "key").where("id <> other").select("id", "other").distinct()
    known = joined(known, verified(texts, stored(pairs, "central-pairs"), size, percent))

    mixed = stored(still_mixed(with_component(unmet, known)), "mixed-buckets")
    keys = mixed.groupBy("id").agg(F.collect_set("key").alias("keys"))
    members = mixed.join(sketched, "id").join(small_side(stored(keys, "keys-of-members"), 24 + 8 * F.size("keys")), "id")
    others = members.select("key", *[F.col(c).alias(f"{c}_other") for c in ("id", "component", "sketch", "keys")])
    met_first = F.array_min(F.array_intersect("keys", "keys_other")) == F.col("key")
    pairs = members.join(others, "key").where("id > id_other and component <> component_other").where(alike(percent) & met_first) \
        .select("id", F.col("id_other").alias("other"))
    return joined(known, verified(texts, stored(pairs, "pairs-apart"), size, percent))


def joined(known: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links."""
    edges = known.select(F.col("node").alias("id"), F.col("component").alias("other")).unionByName(links)
    return stored(connected_components(edges, "id", "other"), "components")


def verified(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    others = stored(pairs.select(F.col("other").alias("id")).distinct(), "partners")
    sets = stored(texts.join(small_side(others, F.lit(16)), "id")
                  .mapInArrow(packed_sets(size), "other long, shingles binary"), "shingle-sets")
    return stored(texts.join(small_side(pairs, F.lit(24)), "id")
                  .join(small_side(sets, 32 + F.length("shingles")), "other")
                  .select("id", "other", "text", "shingles").repartition("id", "other")
                  .mapInArrow(similar(size, percent), "id long, other long"), "verified-links")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group texts linked by a shingle-set similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (set size), ``component_id``
    (the smallest id reachable over links, itself included) and ``kept`` (true for that
    smallest one).  A-Z count as a-z.  A text with fewer words than a shingle is one shingle; a null text,
    or one without words, has an empty set and is linked with nothing.  Ids must be
    integers, unique and not null.  An empty table gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(
        signatures(shingle_words), "id long, n_shingles long, d1 long, d2 long, least array<int>"), "signatures")
    same_set = ["n_shingles", "d1", "d2"]
    groups = stored(signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first")), "equal-sets")
    distinct = stored(signed.join(groups.select(F.col("first").alias("id")), "id", "left_semi")
                      .select("id", "least"), "distinct-sets")

    pairs = stored(candidate_pairs(distinct, percent), "candidate-pairs")
    likeliest = stored(pairs.groupBy("id").agg(F.max(F.struct("agreement", "other")).alias("best"))
                       .select("id", "best.other"), "likeliest-pairs")
    links = verified(texts, likeliest, shingle_words, percent)
    known = stored(connected_components(links, "id", "other"), "components")
    side = small_side(known, F.lit(32))
    apart = pairs.join(likeliest, ["id", "other"], "left_anti") \
        .join(side.select(F.col("node").alias("id"), F.col("component").alias("c1")), "id", "left") \
        .join(side.select(F.col("node").alias("other"), F.col("component").alias("c2")), "other", "left") \
        .where("coalesce(c1, id) <> coalesce(c2, other)") \
        .select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct()
    apart = stored(apart, "pairs-apart")
    known = joined(known, verified(texts, apart, shingle_words, percent))
    final = join_rest(texts, distinct, known, shingle_words, percent)

    members = groups.join(small_side(final, F.lit(32)), F.col("first") == F.col("node"), "left") \
        .select(*same_set, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return signed.drop("least").join(members, same_set, "left") \
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                (component == F.col("id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are 85% similar or more."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, percent=85)
