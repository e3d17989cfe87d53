"""Groups of near-duplicate documents, by Order MinHash.

A text is its word shingles, each labelled with how often it has occurred before, so
that all are distinct. For each of several hash functions the sketch takes the few
smallest labelled shingles and keeps them in text order: two texts share such a part
when they hold the same shingles in the same order, which follows edit similarity
more closely than plain MinHash does. Texts that share a part are compared by a banded
alignment of their shingles, and those similar enough are linked.

Texts with equal words are one node from the start. Within the texts that share a
part, each is first compared with the one of the smallest id, then with a few picked by
a hash; the other pairs are compared only where this leaves them
unconnected. A large group of copies therefore costs a few comparisons per copy, not
one per pair, and no connection is lost.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm.components import components, stored
from claustro.llm.corpus import table
from claustro.llm.hashing import as_long, mix, multipliers, sequence_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketch parts, and shingles in each: two texts of similarity s share a part with a chance of about 1 - (1 - s**4)**20.
PARTS, PART_SHINGLES = 20, 4
#: 64-bit words of the parity bits that tell most dissimilar texts apart before any alignment.
PARITY_WORDS = 16
#: Texts picked by a hash that each text is compared with, before all pairs still unconnected are compared.
PICKS = 3


def labelled_shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's shingles, each with its count of earlier occurrences; a shorter text is one shingle."""
    shingles = sequence_hashes(words, min(size, len(words))) if len(words) else np.zeros(0, np.uint64)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if not new.all():
        run = np.flatnonzero(new)
        earlier = np.arange(len(ranked)) - np.repeat(run, np.diff(run, append=len(ranked)))
        shingles = shingles.copy()
        shingles[order] += mix(earlier.astype(np.uint64)) * np.uint64(2)
    return shingles


def sketch(shingles: np.ndarray, parts: int = PARTS, size: int = PART_SHINGLES) -> np.ndarray:
    """For each part, one hash of the `size` smallest shingles in text order."""
    factors, total = multipliers(parts, 5), np.zeros(parts, np.uint64)
    size = min(size, len(shingles))
    step = max(1, (1 << 19) // max(1, len(shingles)))
    for at in range(0, parts, step):
        hashed = (shingles ^ (shingles >> np.uint64(29))) * factors[at:at + step, None]
        least = np.argpartition(hashed, size - 1, axis=1)[:, :size] if size < len(shingles) else np.tile(np.arange(size), (len(hashed), 1))
        least.sort(axis=1)
        total[at:at + step] = (shingles[least] * multipliers(size, 6)).sum(axis=1)
    return mix(total ^ factors)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit: texts differ in at least as many shingles as in bits."""
    counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles in the best alignment, over all distinct ones; 0 where it is under `least`.

    At that similarity only a bounded number of shingles may stay unmatched, so partners
    can be no further apart than that: the band. Labelled shingles are distinct, so the
    best alignment is the longest run of partners that rises in both texts.
    """
    need = least * (len(a) + len(b)) / (1 + least)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= len(a) + len(b) - 2 * need
    if near.sum() < need - 1e-9 or not len(i):
        return 0.0
    order = np.argsort(i[near])
    path = j[near][order]
    matched = len(path)
    if np.any(path[1:] < path[:-1]):
        tails: list[int] = []
        for x in path.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        matched = len(tails)
    return matched / (len(a) + len(b) - matched) if matched >= need - 1e-9 else 0.0


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words, bounds = word_hashes(batch.column("text"))
        whole, keys, bits = np.zeros((2, batch.num_rows), np.uint64), [], []
        sizes = np.diff(bounds)
        for seed in (0, 1):
            factors = multipliers(int(sizes.max()), 7 + seed)
            for k in np.flatnonzero(sizes):
                whole[seed, k] = (words[bounds[k]:bounds[k + 1]] * factors[:sizes[k]]).sum()
        for k in range(batch.num_rows):
            shingles = labelled_shingles(words[bounds[k]:bounds[k + 1]])
            keys.append(sketch(shingles).view(np.int64) if sizes[k] else None)
            bits.append(parity(shingles))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), as_long(mix(whole[0])), as_long(mix(whole[1])), pa.array(np.maximum(sizes - SHINGLE_WORDS + 1, 1)),
             pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))], ["id", "a", "b", "n", "keys", "bits"])


def _similar(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, last, other = [], None, None
            words, bounds = word_hashes(batch.column("text"))
            partners = batch.column("v").to_pylist()
            for k in range(batch.num_rows):
                if partners[k] != last or other is None:
                    last, other = partners[k], labelled_shingles(word_hashes(batch.column("other").slice(k, 1))[0])
                found.append(aligned_similarity(labelled_shingles(words[bounds[k]:bounds[k + 1]]), other, least) > 0)
            yield pa.RecordBatch.from_arrays([batch.column("cu"), batch.column("cv")], ["u", "v"]).filter(pa.array(found))

    return run


def _linked(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The groups (u, v) that similar texts link, of the pairs (u, v) of text ids in groups (cu, cv)."""
    kind = texts.schema["id"].dataType.simpleString()
    pairs = stored(pairs)
    compared = pairs.select(F.col("u").alias("id")).union(pairs.select("v"))
    texts = texts.join(compared, "id", "left_semi")
    return stored(pairs.join(texts.select(F.col("id").alias("u"), "text"), "u")
                  .join(texts.select(F.col("id").alias("v"), F.col("text").alias("other")), "v")
                  .select("v", "cu", "cv", "text", "other").mapInArrow(_similar(least), f"u {kind}, v {kind}").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """The group of every document: (id, group_id), group_id being the group's smallest id.

    Documents are linked when their 5-word shingles, aligned in order, have at least the
    given similarity (shared over all distinct); a group is all that links connect.
    A text without words, or null, is alone. Rows that share an id share a group; rows
    with a null id are compared with nothing and have a null group.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketches = stored(docs.mapInArrow(_sketches, f"id {kind}, a long, b long, n long, keys array<long>, bits array<long>"))
    nodes = stored(sketches.where("id is not null and keys is not null").groupBy("a", "b")
                   .agg(F.min("id").alias("node"), F.first("n").alias("n"), F.first("keys").alias("keys"),
                        F.first("bits").alias("bits")))
    bits = [f"bits{i}" for i in range(PARITY_WORDS)]
    keyed = nodes.select("node", "n", *[F.col("bits")[i].alias(b) for i, b in enumerate(bits)], F.explode(F.array_distinct("keys")).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("sharing")).where("sharing > 1")
    members = stored(keyed.join(shared, "key").select("key", "node", "n", *bits))
    texts = stored(docs.join(members.select(F.col("node").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"]))
    different = sum(F.bit_count(F.col(b).bitwiseXOR(F.col(f"o.{b}"))) for b in bits)
    most = (F.col("n") + F.col("o.n")) * ((1 - similarity) / (1 + similarity) + 1e-9)
    groups = None
    for picks in ([F.lit(0)], [F.xxhash64(F.lit(k), "key", "node") for k in range(PICKS)], None):
        # A member is compared only with texts that it isn't connected to yet.
        apart = members.withColumn("class", F.col("node")) if groups is None else members.join(groups, "node", "left").select(
            "key", "node", "n", *bits, F.coalesce("component", "node").alias("class"))
        member = F.struct("node", "n", *bits, "class")
        if picks:
            other = apart.groupBy("key").agg(F.array_distinct(F.array(*[F.min_by(member, p) for p in picks])).alias("o")).select("key", F.explode("o").alias("o"))
        else:
            other = apart.select("key", member.alias("o"))
        once = F.lit(True) if picks else F.col("node") > F.col("o.node")
        pairs = (apart.join(other, "key").where(once & (F.col("class") != F.col("o.class")) & (different <= most))
                 .select(F.greatest("node", "o.node").alias("u"), F.least("node", "o.node").alias("v"),
                         F.greatest("class", "o.class").alias("cu"), F.least("class", "o.class").alias("cv")).distinct())
        links = _linked(pairs, texts, similarity)
        if links.isEmpty():
            continue
        # Links lie between the groups found so far, so each step connects a smaller graph.
        joined = components(links)
        if groups is not None:
            inner = joined.select(F.col("node").alias("component"), F.col("component").alias("least"))
            grown = groups.join(inner, "component", "left").select("node", F.coalesce("least", "component").alias("component"))
            joined = grown.union(joined.join(groups, "node", "left_anti"))
        groups = stored(joined)
    classes = nodes.select("a", "b", F.col("node").alias("class"))
    if groups is not None:
        classes = nodes.join(groups, "node", "left").select("a", "b", F.coalesce("component", "node").alias("class"))
    return (sketches.select("id", "a", "b", F.col("keys").isNull().alias("empty")).join(classes, ["a", "b"], "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("id").isNotNull(), F.when(F.col("empty"), F.col("id")).otherwise(F.col("class")))
                    .alias("group_id")))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))
