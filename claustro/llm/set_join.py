"""Documents linked by the overlap of their word sequences, without a missed link.

A document is its set of word shingles; two are linked when these overlap enough
(Jaccard similarity). How partners are found depends on the size of the sets:

Small sets are joined on subsets. Two linked sets of known sizes share at least so many
shingles, so they have a subset of just that size in common, and each set lists all of its own.

Large sets scan inverted lists. A set is sorted from rare to frequent shingles, and
linked sets have a shingle in common among the first few of both, so only those are
listed. Frequencies come from a table of fixed size over all documents; they decide how
long the lists get, never what is found.

The boundary between the two is where their estimated costs cross. Equal sets are one
from the start. In a list, sets are compared with one member first, then with a few more,
and after that only with members that they aren't connected to yet, so that a large
group of near copies costs a few comparisons for each and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claustro.llm.components import components, stored
from claustro.llm.corpus import one_row_per_id, table
from claustro.llm.hashing import LOWER_WORDS, as_long, mix, multipliers, sequence_hashes, text_slices, word_hashes
from claustro.llm.key_filter import key_filter, passing_rows

SHINGLE_WORDS = 5
#: Shared shingles per hundred distinct ones that link two documents.
PERCENT = 80
#: Sets up to this size may be joined on subsets; cost decides where it ends.
LARGEST_SMALL = 14
#: Entries of the frequency table (two megabytes).
FREQUENCIES = 1 << 18
#: Members of a list that each of the others is compared with before the rest.
PICKS = 3


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a shorter text is one shingle, one without words has none."""
    words, bounds = word_hashes(texts, LOWER_WORDS)
    shingles = sequence_hashes(words, size)
    return [np.unique(shingles[a:b - size + 1] if b - a >= size else sequence_hashes(words[a:b], b - a)) if b > a
            else np.zeros(0, np.uint64) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def least_shared(a: int, b: int, percent: int) -> int:
    """Shingles that linked sets of a and b shingles share at least."""
    return -(-percent * (a + b) // (100 + percent))


def odd_bits(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each of at least as many bits: sets differ in no fewer shingles than bits."""
    size = max(64, 1 << max(0, len(shingles) - 1).bit_length())
    counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % size, minlength=size)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two sets differ, the longer row folded to the length of the shorter."""
    a, b = sorted((a, b), key=len)
    long, size = int.from_bytes(b, "little"), 8 * len(b)
    while size > 8 * len(a):
        size //= 2
        long = (long >> size) ^ (long & ((1 << size) - 1))
    return (long ^ int.from_bytes(a, "little")).bit_count()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and bits of every set, and the small sets themselves."""
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        digest = mix(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64))
        small = pa.array([s.view(np.int64) if 0 < len(s) <= LARGEST_SMALL else None for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), as_long(digest), pa.array([len(s) for s in sets], pa.int64()), small,
                                          pa.array([odd_bits(s) for s in sets], pa.binary())], ["id", "digest", "n", "small", "bits"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents the shingles of each table entry occur."""
    counts = np.zeros(FREQUENCIES, np.int64)
    for batch in text_slices(batches, "text"):
        every = np.concatenate(shingle_sets(batch.column("text")))
        counts += np.bincount((every % np.uint64(FREQUENCIES)).astype(np.int64), minlength=FREQUENCIES)
    used = np.flatnonzero(counts)
    for part in np.array_split(used, len(used) // 10_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], ["entry", "n"])


def frequency_ranks(docs: DataFrame) -> np.ndarray:
    """For each entry of the frequency table its place from rare to frequent."""
    found = docs.select("text").mapInArrow(_frequencies, "entry int, n long").groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(FREQUENCIES, np.int64)
    counts[found.column("entry").to_numpy()] = found.column("n").to_numpy()
    ranks = np.empty(FREQUENCIES, np.uint32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(FREQUENCIES)
    return ranks


def _list_keys(ranks: np.ndarray, above: int, percent: int):
    """The first shingles of every set that may be linked with one of more than `above` shingles.

    `place` counts the shingles before a key: partners whose first shingle in common this is can't share those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            keys, sizes, digests, places, seen = [], [], [], [], set()
            for s in shingle_sets(batch.column("text")):
                n, digest = len(s), mix(mix(s).sum(dtype=np.uint64, keepdims=True))[0]
                if 100 * n < percent * (above + 1) or (digest, n) in seen:
                    continue
                seen.add((digest, n))
                first = n + percent * -n // 100 + 1
                rank = ranks[(s % np.uint64(FREQUENCIES)).astype(np.int64)]
                if first < n:
                    near = np.argpartition(rank, first)
                    near = near[rank[near] <= rank[near[first]]]
                else:
                    near = np.arange(n)
                keys.append(s[near[np.lexsort((s[near], rank[near]))[:first]]])
                sizes.append(np.full(len(keys[-1]), n))
                digests.append(np.full(len(keys[-1]), digest))
                places.append(np.arange(len(keys[-1])))
            if keys:
                yield pa.RecordBatch.from_arrays([as_long(np.concatenate(keys)), as_long(np.concatenate(digests)), pa.array(np.concatenate(sizes)),
                                                  pa.array(np.concatenate(places))], ["key", "digest", "n", "place"])

    return run


def subset_sizes(n: int, up_to: int, percent: int) -> list[tuple[int, int, int]]:
    """For every partner size that a set of n shingles may be linked with: the two sizes in order, and the size of subset they share."""
    return [(min(n, m), max(n, m), least_shared(n, m, percent)) for m in range(1, up_to + 1) if 100 * min(n, m) >= percent * max(n, m)]


def _subset_keys(up_to: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = [], []
            for k, row in enumerate(batch.column("small")):
                s = mix(row.values.to_numpy().view(np.uint64))
                for a, b, shared in subset_sizes(len(s), up_to, percent):
                    left_out = np.array(list(combinations(range(len(s)), len(s) - shared)), np.int64)
                    subsets = s.sum(dtype=np.uint64) - s[left_out].sum(1, dtype=np.uint64)
                    keys.append(mix(subsets ^ multipliers(a * 64 + b, 11)[-1]))
                    at.append(np.full(len(subsets), k))
            if keys:
                at = pa.array(np.concatenate(at))
                yield pa.RecordBatch.from_arrays([as_long(np.concatenate(keys)), batch.column("digest").take(at), batch.column("n").take(at),
                                                  pa.array(np.zeros(len(at), np.int64))], ["key", "digest", "n", "place"])

    return run


def cheapest_boundary(sets: DataFrame, percent: int) -> int:
    """The largest size of sets to join on subsets, so that subsets listed and list entries scanned are fewest."""
    small = sets.where("small is not null").select("n", F.explode("small").alias("shingle"))
    lists = small.groupBy("shingle").agg(F.count(F.lit(1)).alias("length"))
    rows = small.join(lists, "shingle").groupBy("n").agg(F.count(F.lit(1)).alias("shingles"), F.sum("length").alias("scanned")).collect()
    subsets, scans = dict.fromkeys(range(LARGEST_SMALL + 1), 0), dict.fromkeys(range(LARGEST_SMALL + 1), 0)
    for r in rows:
        subsets[r["n"]] = r["shingles"] // r["n"] * sum(comb(r["n"], shared) for _, _, shared in subset_sizes(r["n"], LARGEST_SMALL, percent))
        scans[r["n"]] = r["scanned"] * (r["n"] + percent * -r["n"] // 100 + 1) // r["n"]
    return min(subsets, key=lambda x: sum(subsets[n] if n <= x else scans[n] for n in subsets))


def _likely_pairs(percent: int):
    """The pairs whose bits differ in no more places than the shingles of linked sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_numpy() + batch.column("on").to_numpy()
            bits = zip(batch.column("bits").to_pylist(), batch.column("obits").to_pylist())
            different = np.array([differing_bits(a, b) for a, b in bits], np.int64)
            yield batch.select(["u", "v", "cu", "cv"]).filter(pa.array(different * (100 + percent) <= (100 - percent) * sizes))

    return run


def _linked_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, last, other = [], None, None
            for k, (own, partner) in enumerate(zip(shingle_sets(batch.column("text")), batch.column("v").to_pylist())):
                if partner != last or other is None:
                    last, other = partner, shingle_sets(batch.column("other").slice(k, 1))[0]
                shared = len(np.intersect1d(own, other, assume_unique=True))
                found.append(100 * shared >= percent * (len(own) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("cu"), batch.column("cv")], ["u", "v"]).filter(pa.array(found))

    return run


def linked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """For every id the size of its shingle set and the smallest id that links lead to: (id, n_shingles, component_id).

    Documents are linked when they share at least `percent` of a hundred of their distinct shingles.
    One without words, or with null text, has an empty set and is linked with nothing.
    Rows that share an id count as one text, made up of their different texts; rows with a null id are left out.
    """
    docs = one_row_per_id(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    kind = docs.schema["id"].dataType.simpleString()
    sets = stored(docs.mapInArrow(_sets, f"id {kind}, digest long, n long, small array<long>, bits binary"))
    nodes = stored(sets.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("node"), F.first("small").alias("small"), F.first("bits").alias("bits")))
    boundary = cheapest_boundary(nodes, percent)
    keyed = docs.select("text").mapInArrow(_list_keys(frequency_ranks(docs), boundary, percent), "key long, digest long, n long, place long")
    keyed = keyed.union(nodes.where(F.col("n") <= boundary).select("digest", "n", "small").mapInArrow(_subset_keys(boundary, percent), keyed.schema))
    by_key = Window.partitionBy("key").orderBy("digest", "n")
    copy = (F.lag("digest").over(by_key) == F.col("digest")) & (F.lag("n").over(by_key) == F.col("n"))
    listed = keyed.withColumn("copy", F.coalesce(copy, F.lit(False))).where("not copy").drop("copy")
    has = lambda k: F.lag("n", k).over(by_key).isNotNull()
    first = [F.first(c).over(by_key).alias(f"o{c}") for c in ("digest", "n", "place")]
    # Every member meets the first of its list here. Only lists of three and more are needed again.
    lists = stored(listed.select("*", *first, (has(1) & has(-1) | has(2) | has(-2)).alias("many"), has(1).alias("later")).where("many or later")
                   .withColumn("key", F.when(F.col("many"), F.col("key"))))
    members = stored(lists.where("many").join(nodes.select("digest", "n", "node"), ["digest", "n"]).select("key", "node", "n", "place"))
    left = F.least(F.col("n") - F.col("place"), F.col("on") - F.col("oplace"))
    fits = left * (100 + percent) >= percent * (F.col("n") + F.col("on"))

    def links_of(pairs: DataFrame) -> DataFrame:
        """The linked ones of some pairs (u, v) of nodes, as their classes (cu, cv)."""
        likely = stored(pairs.mapInArrow(_likely_pairs(percent), f"u {kind}, v {kind}, cu {kind}, cv {kind}"))
        wanted = key_filter(likely.select(F.xxhash64("u").alias("hash")).union(likely.select(F.xxhash64("v"))), "hash")
        texts = docs.withColumn("hash", F.xxhash64("id")).mapInArrow(passing_rows(wanted, "hash"), f"id {kind}, text string, hash long")
        return stored(likely.join(texts.select(F.col("id").alias("u"), "text"), "u")
                      .join(texts.select(F.col("id").alias("v"), F.col("text").alias("other")), "v")
                      .select("v", "cu", "cv", "text", "other").mapInArrow(_linked_pairs(percent), f"u {kind}, v {kind}").distinct())

    facts = nodes.select("digest", "n", "node", "bits")
    other = facts.toDF("odigest", "on", "v", "obits")
    met = lists.where(F.col("later") & fits).select("digest", "n", "odigest", "on").distinct()
    links = links_of(met.join(facts.withColumnRenamed("node", "u"), ["digest", "n"]).join(other, ["odigest", "on"])
                     .withColumn("cu", F.col("u")).withColumn("cv", F.col("v")))
    groups = None if links.isEmpty() else stored(components(links))
    for picks in ([F.xxhash64(F.lit(k), "key", "node") for k in range(PICKS)], None):
        apart = members.withColumn("class", F.col("node")) if groups is None else members.join(groups, "node", "left").select(
            "key", "node", "n", "place", F.coalesce("component", "node").alias("class"))
        member = F.struct("node", "n", "place", "class")
        if picks:
            partner = apart.groupBy("key").agg(F.array_distinct(F.array(*[F.min_by(member, p) for p in picks])).alias("o")).select("key", F.explode("o").alias("o"))
        else:
            partner = apart.select("key", member.alias("o"))
        partner = partner.select("key", F.col("o.node").alias("v"), F.col("o.n").alias("on"), F.col("o.place").alias("oplace"), F.col("o.class").alias("cv"))
        once = F.lit(True) if picks else F.col("node") > F.col("v")
        met = (apart.join(partner, "key").where(once & fits & (F.col("class") != F.col("cv")))
               .select(F.greatest("node", "v").alias("u"), F.least("node", "v").alias("v"),
                       F.greatest("class", "cv").alias("cu"), F.least("class", "cv").alias("cv")).distinct())
        links = links_of(met.join(facts.select(F.col("node").alias("u"), "n", "bits"), "u").join(other.drop("odigest"), "v"))
        if links.isEmpty():
            continue
        joined = components(links)
        if groups is not None:
            inner = joined.select(F.col("node").alias("component"), F.col("component").alias("least"))
            grown = groups.join(inner, "component", "left").select("node", F.coalesce("least", "component").alias("component"))
            joined = grown.union(joined.join(groups, "node", "left_anti"))
        groups = stored(joined)
    classes = nodes.select("digest", "n", "node").withColumn("class", F.col("node"))
    if groups is not None:
        classes = nodes.join(groups, "node", "left").select("digest", "n", F.coalesce("component", "node").alias("class"))
    return (sets.select("id", "digest", "n").join(classes.select("digest", "n", "class"), ["digest", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("class", "id").alias("component_id")))


def links_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document under links of 80 % shared five-word shingles."""
    return linked_documents(table(spark, data_dir, "documents"))
