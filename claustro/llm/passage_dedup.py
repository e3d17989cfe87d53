"""Remove passages that occur earlier in the corpus, by hashes of all windows of words.

A window of `window` words that also occurs in an earlier document, or before in the
same one, is a duplicate, and its words go. Overlapping windows join up, so a passage
of any greater length is found whole, also when its parts come from several documents.

Windows are looked up in two levels, to move little data. Each window names its
smallest short word sequence as its anchor, so equal windows have equal anchors and
about one word in eight starts one. Only windows whose anchor occurs more than once in
the corpus are compared. A bitmap tells them apart where the texts are read, so texts
move once, to meet their repeats. Its size is bounded: in a very large corpus it lets
more windows through, which then find no partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claustro.llm.components import stored
from claustro.llm.corpus import table
from claustro.llm.hashing import as_long, mix, owners, sequence_hashes, text_slices, word_hashes
from claustro.llm.key_filter import key_filter, passes

#: Words in an anchor.
ANCHOR_WORDS = 6


def _anchored_windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, text bounds, and of each window its first word, its text and its anchor."""
    words, bounds = word_hashes(texts)
    size = min(ANCHOR_WORDS, window)
    grams = sequence_hashes(words, size)
    low, span, width = grams, 1, window - size + 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    if span < width:
        low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
    owner = owners(bounds)
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return words, bounds, none, none, np.zeros(0, np.uint64)
    at = np.flatnonzero(owner[:len(low)] == owner[window - 1:])
    return words, bounds, at, owner[at], low[at]


def _anchors(window: int):
    """The distinct anchors of some texts, and how often each stands there, up to twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, bounds, at, owner, anchor = _anchored_windows(batch.column("text"), window)
            if not len(at):
                continue
            size = min(ANCHOR_WORDS, window)
            grams, every = sequence_hashes(words, size), owners(bounds)
            places = np.sort(grams[every[:len(grams)] == every[size - 1:]])
            anchor = np.unique(anchor)
            twice = np.isin(anchor, places[1:][places[1:] == places[:-1]])
            yield pa.RecordBatch.from_arrays([as_long(anchor), pa.array(1 + twice.astype(np.int32))], ["anchor", "places"])

    return run


def _windows(window: int, shared: bytes):
    """The windows at shared anchors: a hash of their words in two parts, the first word's index, and whether they occur
    earlier within the same slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, bounds, at, owner, anchor = _anchored_windows(batch.column("text"), window)
            hit = passes(shared, anchor)
            at, owner = at[hit], owner[hit]
            if not len(at):
                continue
            a, b = sequence_hashes(words, window, 3, at), sequence_hashes(words, window, 4, at) >> np.uint64(32)
            place = pc.rank(batch.column("id"), tiebreaker="dense").to_numpy()[owner]
            order = np.lexsort((at, owner, place, b, a))
            same = np.zeros(len(at), bool)
            same[1:] = (a[order][1:] == a[order][:-1]) & (b[order][1:] == b[order][:-1])
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))
            again = np.zeros(len(at), bool)
            again[order] = same & ((place[order] > place[order][first]) | (owner[order] == np.roll(owner[order], 1)))
            # What is known to be a repeat needs no partner; keys of their own spread such windows over the tasks.
            a[again] = mix(at[again].astype(np.uint64) ^ a[again])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), as_long(a), pa.array(b.astype(np.uint32).view(np.int32)),
                 pa.array((at - bounds[owner]).astype(np.int32)), pa.array(again)], ["id", "a", "b", "start", "again"])

    return run


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """The windows of `docs` (id, text) whose words occur earlier: (id, starts), starts being word indexes.

    Earlier means in a document with a smaller id, or before in the same document.
    Rows that share an id count as one document; rows with a null id have no place in
    the order and are left out. Texts shorter than a window and null texts have none.
    """
    docs = docs.where(F.col("id").isNotNull()).select("id", "text")
    kind = docs.schema["id"].dataType.simpleString()
    shared = stored(docs.mapInArrow(_anchors(window), "anchor long, places int").groupBy("anchor")
                    .agg(F.sum("places").alias("places")).where("places > 1").select("anchor"))
    windows = docs.mapInArrow(_windows(window, key_filter(shared, "anchor")), f"id {kind}, a long, b int, start int, again boolean")
    order = F.rank().over(Window.partitionBy("a", "b").orderBy("id"))
    return (windows.select("id", "start", "again", order.alias("place")).where("again or place > 1")
            .groupBy("id").agg(F.collect_set("start").alias("starts")))


def covered_words(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of a text's words lie in one of the windows."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges[:-1]) > 0


def _kept(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = (text or "").encode().split()
                n = len(words)
                if starts.is_valid:
                    gone = covered_words(n, starts.values.to_numpy(zero_copy_only=False), window)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                rows.append((n, n - len(words), b" ".join(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    return run


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Each document without the words of every window that occurs earlier in the corpus.

    Returns a row per input row: the id, n_words, n_removed and kept, the words that
    stay, joined by one space. Words are runs of characters other than ASCII white
    space. Null text has no words. See repeated_windows for ids that are null or shared.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return (docs.join(repeated_windows(docs, window), "id", "left").select("id", "text", "starts")
            .mapInArrow(_kept(window), f"id {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_col))


def repeated_passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat an earlier passage of 20 words or more, and a digest of the rest."""
    return drop_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
