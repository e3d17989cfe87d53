"""The documents that match each of many query texts best, by weighted shared words.

The inverted index is dealt out by term: owners hold terms of like frequency, the rarest
first. Queries travel from owner to owner in bundles that carry the documents found so
far with their scores, for one block of documents at a time; every owner adds what its
terms contribute. The best scores so far and the most that later owners can add tell
which documents can no longer be among the best, so that common words, met last,
add to few documents instead of finding them all. All contributions are whole numbers,
so the order in which they are added doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claustro.llm.components import stored
from claustro.llm.corpus import one_row_per_id, table
from claustro.llm.hashing import alphabet, as_long, byte_view, owners, text_slices, word_hashes, word_starts
from claustro.llm.key_filter import key_filter, passes

TOP = 10
#: Owners by the share of documents that a term occurs in, at most; one more has the rest.
OWNER_SHARES = (0.001, 0.03)
#: Queries that travel together, and bytes of text whose documents make up a block.
BUNDLE_ITEMS, BLOCK_BYTES = 256, 4 << 20
#: Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A to Z in lower case.
TERMS = alphabet(bytes(c for c in range(128) if not chr(c).isalnum()), True)

ACCUMULATORS = "bundle long, block long, item long, docs array<long>, scores array<long>, highest array<long>"


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        data, offsets = byte_view(batch.column("text"))
        counts = np.diff(np.searchsorted(word_starts(TERMS[data], offsets), offsets))
        yield pa.RecordBatch.from_arrays([pa.array([int((counts > 0).sum())]), pa.array([int(counts.sum())])], ["documents", "terms"])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        terms, bounds = word_hashes(batch.column("text"), TERMS)
        yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owners(bounds))), as_long(terms)], ["item", "term"])


def _postings(wanted: bytes, documents: int, terms: int):
    """Inverted lists of the wanted terms over one block of documents at a time, named by its smallest id.

    An entry is a document and what a term of weight 1 adds to its score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            words, bounds = word_hashes(batch.column("text"), TERMS)
            ids, text = batch.column("id").to_numpy(), owners(bounds)
            length = np.array([10 + 90 * n * documents // max(1, terms) for n in np.diff(bounds).tolist()], np.int64)
            hit = np.flatnonzero(passes(wanted, words))
            if not len(hit):
                continue
            order = hit[np.argsort(words[hit], kind="stable")]
            word, text = words[order], text[order]
            change = word[1:] != word[:-1]
            entry = np.flatnonzero(np.append(True, change | (text[1:] != text[:-1])))
            count = np.diff(entry, append=len(word))
            add = 10 ** 9 * count // (1000 * count + 8 * length[text[entry]])
            first = np.flatnonzero(np.append(True, word[entry][1:] != word[entry][:-1]))
            offsets = pa.array(np.append(first, len(entry)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first), ids.min())), as_long(word[entry][first]),
                 pa.ListArray.from_arrays(offsets, pa.array(ids[text[entry]])), pa.ListArray.from_arrays(offsets, pa.array(add.astype(np.int32)))],
                ["block", "term", "docs", "adds"])

    return run


def _owner_stage(top: int, last: bool):
    """One owner's part for a bundle and a block: the documents carried so far (left) and the owner's lists (right)."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = left.combine_chunks(), right.combine_chunks()
        lists = lambda rows, name: [x.values.to_numpy() for x in rows.column(name)]
        found = [*lists(left, "docs"), *lists(right, "docs")]
        every = np.unique(np.concatenate(found))
        least = dict(zip(left.column("item").to_pylist(), left.column("least").to_pylist()))
        holders = right.column("holders").to_pylist()
        for holder in holders:
            least.update((h["item"], h["least"]) for h in holder)
        row = {item: k for k, item in enumerate(least)}
        scores = np.zeros((len(row), len(every)), np.int64)
        for item, docs, carried in zip(left.column("item").to_pylist(), found, lists(left, "scores")):
            scores[row[item], np.searchsorted(every, docs)] = carried
        for holder, weight, docs, adds in zip(holders, right.column("weight").to_pylist(), found[left.num_rows:], lists(right, "adds")):
            at, add = np.searchsorted(every, docs), weight * adds.astype(np.int64)
            for h in holder:
                scores[row[h["item"]], at] += add
        out = []
        for item, k in row.items():
            kept = np.flatnonzero(scores[k] >= max(1, least[item]))
            if len(kept):
                best = kept[np.lexsort((every[kept], -scores[k][kept]))[:top]]
                kept = best if last else kept
                out.append((item, every[kept], scores[k][kept], scores[k][best]))
        key = right if right.num_rows else left
        same = lambda name: pa.array([key.column(name)[0].as_py()] * len(out), pa.int64())
        numbers = lambda n: pa.array([x[n] for x in out], pa.list_(pa.int64()))
        return pa.table([same("bundle"), same("block"), pa.array([x[0] for x in out], pa.int64()), numbers(1), numbers(2), numbers(3)],
                        ["bundle", "block", "item", "docs", "scores", "highest"])

    return run


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", shares: tuple[float, ...] = OWNER_SHARES) -> DataFrame:
    """The `top` documents for each item: (item, rank, id, score), by descending score, then ascending id.

    A document's score sums, over the item's distinct terms, the term's weight (higher for
    rarer terms) times how much of the document it makes up. Ids are whole numbers. Rows that
    share an id count as one text, made up of their different texts; null ids and null texts take no part, and an item
    without terms, or whose terms no document holds, has no rows.
    """
    docs = one_row_per_id(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    items = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null")
    totals = docs.select("text").mapInArrow(_lengths, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    documents, length = totals[0] or 0, totals[1] or 0
    asked = stored(items.mapInArrow(_item_terms, "item long, term long").distinct())
    bundles = asked.select("item").distinct().count() // BUNDLE_ITEMS + 1
    index = stored(docs.mapInArrow(_postings(key_filter(asked, "term"), documents, length), "block long, term long, docs array<long>, adds array<int>")
                   .join(asked.select("term").distinct(), "term"))

    df = F.sum(F.size("docs"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * documents).cast("int") for share in shares)
    terms = stored(asked.join(index.groupBy("term").agg(df.alias("df"), F.max(F.array_max("adds")).cast("long").alias("most")), "term")
                   .select("item", "term", weight.alias("weight"), owner.alias("owner"), (weight * F.col("most")).alias("most")))
    carried = index.sparkSession.createDataFrame([], ACCUMULATORS)
    for stage in range(len(shares) + 1):
        # What a document must have after this stage to be among the best in the end, judged by the best of the stages before.
        order = Window.partitionBy("item").orderBy(F.desc("score"))
        tenth = (carried.select("item", F.explode("highest").alias("score")).withColumn("place", F.row_number().over(order))
                 .where(F.col("place") <= top).groupBy("item").agg(F.count(F.lit(1)).alias("places"), F.min("score").alias("score")).where(F.col("places") == top))
        later = terms.groupBy("item").agg(F.sum(F.when(F.col("owner") > stage, F.col("most")).otherwise(0)).alias("later"))
        least = stored(later.join(tenth, "item", "left").select("item", F.coalesce(F.col("score") - F.col("later"), F.lit(0)).alias("least")))
        lists = (terms.where(F.col("owner") == stage).join(least, "item").groupBy(F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle"), "term", "weight")
                 .agg(F.collect_list(F.struct("item", "least")).alias("holders")).join(index, "term")
                 .select("bundle", "block", "weight", "holders", "docs", "adds"))
        carried = stored(carried.join(least, "item").select("bundle", "block", "item", "least", "docs", "scores").groupBy("bundle", "block")
                         .cogroup(lists.groupBy("bundle", "block")).applyInArrow(_owner_stage(top, stage == len(shares)), ACCUMULATORS))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (carried.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("x"))
            .select("item", F.col("x.docs").alias("id"), F.col("x.scores").alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top).select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
