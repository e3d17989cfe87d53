"""How far the words of each source lie from those of the other sources in its language.

Word counts are gathered under fixed-width digests, never under the words themselves, so
what is shuffled doesn't depend on how long words are. Words are read again only for the
digests that occur in enough documents: the smallest and the largest word under each of
them show whether two words share it, in which case these are counted apart. Only the
words that the report names are joined back as text.

Shares are compared exactly, in whole numbers (a share of one is 10**9), with two added
to every count so that a missing word has a share too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claustro.llm.components import stored
from claustro.llm.corpus import table
from claustro.llm.hashing import alphabet, as_long, byte_view, mix, owners, text_slices, word_hashes, word_starts
from claustro.llm.key_filter import key_filter, passes

#: Documents of a language that a word must occur in, and the words reported for a source.
LEAST_DOCUMENTS, TOP_TERMS = 10, 10
#: Shares of sources times words that a task compares at once.
CELLS = 200_000
#: Bytes of text whose words are counted together before anything is sent on.
COUNTED_BYTES = 2 << 20
#: Words are runs of ASCII letters and of characters beyond ASCII, with A to Z in lower case.
LETTERS = alphabet(bytes(c for c in range(128) if not chr(c).isalpha()), True)


def _digests(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = word_hashes(texts, LETTERS)
    return words >> np.uint64(64 - bits), owners(bounds)


def _counts(bits: int):
    """Per slice of text: how often each source has a digest, and in how many documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", COUNTED_BYTES):
            batch = batch.sort_by("source_key")
            digest, text = _digests(batch.column("text"), bits)
            if not len(digest):
                continue
            source = batch.column("source_key").to_numpy()
            order = np.argsort(digest, kind="stable")
            digest, text = digest[order], text[order]
            own = source[text]
            change = digest[1:] != digest[:-1]
            new = np.flatnonzero(np.append(True, change | (own[1:] != own[:-1])))
            documents = np.add.reduceat(np.append(True, change | (text[1:] != text[:-1])).astype(np.int64), new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[new]), as_long(digest[new]), pa.array(np.diff(new, append=len(digest))), pa.array(documents)],
                ["source_key", "digest", "n", "documents"])

    return run


def _words(wanted: bytes, bits: int, counted: bool):
    """The words under the wanted digests: each once per slice of text, or, if counted, once per document with its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", COUNTED_BYTES):
            digest, text = _digests(batch.column("text"), bits)
            hit = np.flatnonzero(passes(wanted, digest))
            if not len(hit):
                continue
            # Words that share a digest differ in these hashes.
            whole = mix(word_hashes(batch.column("text"), LETTERS, 2)[0][hit] * np.uint64(3) ^ word_hashes(batch.column("text"), LETTERS)[0][hit])
            if counted:
                whole = mix(whole ^ mix(text[hit].astype(np.uint64)))
            _, first, count = np.unique(whole, return_index=True, return_counts=True)
            hit = hit[first]
            data, offsets = byte_view(batch.column("text"))
            codes = LETTERS[data]
            starts = word_starts(codes, offsets)
            stops = np.sort(np.append(np.flatnonzero(codes == 0), offsets[1:]))
            begin = starts[hit]
            end = stops[np.searchsorted(stops, begin, "right")]
            lower = (codes - (codes > 0)).astype(np.uint8).tobytes()
            found = pa.array([lower[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()).cast(pa.string())
            columns, names = [as_long(digest[hit]), found], ["digest", "word"]
            if counted:
                columns += [batch.column("source_key").take(pa.array(text[hit])), pa.array(count)]
                names += ["source_key", "n"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10**9 * (count + 2) / (total + 2 * terms)), exact for counts of any size."""
    wide = "decimal(20,0)"
    return F.call_function("div", F.lit(10 ** 9).cast("decimal(10,0)") * (count + 2).cast(wide), (total + 2 * terms).cast(wide)) + 1


def difference(p: Column, q: Column) -> Column:
    """floor((p - q)**2 / (p + q)) for shares up to 10**9 + 1."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compared(left: pa.Table, right: pa.Table) -> pa.Table:
    """Differences between all sources of a language, summed over one part of its words.

    left has the shares of words that occur (place, word, share), right every source of
    the language with the share of a word that it lacks (place, absent).
    """
    absent = np.zeros(right.num_rows, np.int64)
    absent[right.column("place").to_numpy()] = right.column("absent").to_numpy()
    _, word = np.unique(left.column("word").to_numpy(), return_inverse=True)
    shares = np.repeat(absent[:, None], int(word.max(initial=-1)) + 1, 1)
    shares[left.column("place").to_numpy(), word] = left.column("share").to_numpy()
    one, other, value = [], [], []
    for k in range(len(absent) - 1):
        rest = shares[k + 1:]
        one.append(np.full(len(rest), k))
        other.append(np.arange(k + 1, len(absent)))
        value.append(((rest - shares[k]) ** 2 // (rest + shares[k])).sum(1))
    whole = lambda parts: pa.array(np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64))
    lang = right.column("lang")[0].as_py()
    return pa.table({"lang": pa.array([lang] * sum(map(len, one)), pa.string()), "one": whole(one), "other": whole(other), "value": whole(value)})


def kept_terms(docs: DataFrame, groups: DataFrame, least: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """The terms of enough documents of their language, by digest: their counts per source, and their words.

    Counts are (source_key, lang, digest, word, n), where word is empty unless several
    words share the digest; words are (digest, word, text).
    """
    lang_of = groups.select("source_key", "lang")
    counts = stored(docs.mapInArrow(_counts(bits), "source_key long, digest long, n long, documents long")
                    .groupBy("source_key", "digest").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    enough = lambda rows, *key: rows.groupBy("lang", *key).agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least).select("lang", *key)
    kept = stored(enough(counts.join(lang_of, "source_key"), "digest"))
    wanted = key_filter(kept, "digest")
    words = stored(docs.mapInArrow(_words(wanted, bits, False), "digest long, word string").groupBy("digest")
                   .agg(F.min("word").alias("low"), F.max("word").alias("high")).join(kept.select("digest").distinct(), "digest"))
    counts = counts.join(lang_of, "source_key").join(kept, ["lang", "digest"]).select("source_key", "lang", "digest", F.lit("").alias("word"), "n")
    names = words.select("digest", F.lit("").alias("word"), F.col("low").alias("text"))
    shared = stored(words.where("low != high").select("digest"))
    if not shared.isEmpty():
        apart = stored(docs.mapInArrow(_words(key_filter(shared, "digest"), bits, True), "digest long, word string, source_key long, n long")
                       .join(shared, "digest").groupBy("source_key", "digest", "word")
                       .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("documents")).join(lang_of, "source_key"))
        counts = counts.join(shared, "digest", "left_anti").select("source_key", "lang", "digest", "word", "n").union(
            apart.join(enough(apart, "digest", "word"), ["lang", "digest", "word"]).select("source_key", "lang", "digest", "word", "n"))
        names = names.join(shared, "digest", "left_anti").union(apart.select("digest", "word", F.col("word").alias("text")).distinct())
    return stored(counts), names


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, bits: int = 64) -> DataFrame:
    """For every source of a language: the other sources by how far their words differ, and the words it uses most beyond its language.

    Returns (lang, source, part, item, value, rank). In part `pair` item is another source
    and value the summed difference over all terms that at least `least` documents of the
    language hold; in part `term` item is one of the `top` terms whose share in the source is above that in the language.
    Null text, language and source count as empty; every row is a document of its own.
    Equal values rank by item. `bits` is the width of the digests.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(empty(text_col).alias("text"), empty(lang_col).alias("lang"), empty(source_col).alias("source"))
    groups = docs.select("lang", "source").distinct().withColumn("source_key", F.xxhash64("lang", "source"))
    docs = docs.select(F.xxhash64("lang", "source").alias("source_key"), "text")
    groups = stored(groups)
    counts, names = kept_terms(docs, groups, least, bits)

    totals = stored(counts.groupBy("lang", "digest", "word").agg(F.sum("n").alias("in_lang")))
    langs = totals.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    groups = stored(groups.join(counts.groupBy("source_key").agg(F.sum("n").alias("total")), "source_key", "left").join(langs, "lang", "left")
                    .select("lang", "source", "source_key", none("terms"), none("total"), none("lang_total"),
                            (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long").alias("place")))
    shares = counts.join(groups.drop("lang"), "source_key").withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))

    cells = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.first("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    parts = cells // CELLS + 1
    part = F.pmod(F.xxhash64("digest", "word"), F.lit(parts).cast("long")).alias("part")
    left = shares.select("lang", part, "place", F.xxhash64("digest", "word").alias("word"), "share")
    right = (groups.where("terms > 0").select(F.col("lang").alias("lang"), F.col("place").alias("place"), share(F.lit(0), F.col("total"), F.col("terms")).alias("absent"),
                                              F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")))
    differences = (left.groupBy("lang", "part").cogroup(right.groupBy("lang", "part"))
                   .applyInArrow(_compared, "lang string, one long, other long, value long")
                   .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    differences = differences.union(differences.select("lang", "other", "one", "value"))
    source, other = groups.select("lang", "source", F.col("place").alias("one")), groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    by_source = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (source.join(other, "lang").where("one != other").join(differences, ["lang", "one", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", none("value")).withColumn("rank", F.row_number().over(by_source)))

    # Ties at the last rank stay until their words are known.
    most = Window.partitionBy("source_key").orderBy(F.desc("value"))
    in_lang = share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    terms = (shares.join(totals, ["lang", "digest", "word"]).withColumn("q", in_lang).where("share > q")
             .select("source_key", "lang", "source", "digest", "word", difference(F.col("share"), F.col("q")).alias("value"))
             .withColumn("near", F.rank().over(most)).where(F.col("near") <= top)
             .join(names, ["digest", "word"]).select("lang", "source", F.lit("term").alias("part"), F.col("text").alias("item"), "value")
             .withColumn("rank", F.row_number().over(by_source)).where(F.col("rank") <= top))
    return pairs.union(terms)


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence report over all documents."""
    return source_divergence(table(spark, data_dir, "documents"))
