"""Table-to-table similarity joins without comparing all pairs.

* ``trigram_self_join``: pairs of texts whose trigram Jaccard similarity is at
  least t. Prefix filtering (Chaudhuri et al. 2006; Bayardo et al. 2007, with
  the shorter index prefix of AllPairs): order trigrams globally by rarity; two
  sets with Jaccard >= t share a trigram among their prefixes; candidates also
  pass the length filter |B| <= |A|/t. Candidates are verified on the full
  trigram sets where they meet, so only similar pairs are written anywhere.
* ``edit_one_self_join``: pairs of strings at Levenshtein distance 1. Every such
  pair shares a key of the deletion neighbourhood (the string itself or the string
  with one character removed; Bocek et al., FastSS), so an equi-join on those keys
  finds every candidate; the distance then verifies it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claustro.functions.text import similarity_of_sets, trigrams

_EPS = 1e-9
#: Texts that probe one part of a frequent trigram, about.
ROWS_PER_PART = 5_000
#: 64-bit numbers that tell a text's trigrams apart from another's.
BIT_WORDS = 4


def trigram_self_join(values: DataFrame, col: str, threshold: float) -> DataFrame:
    """Distinct values of ``col``; rows (a, b, similitud) with a < b and similarity >= threshold.

    For a pair ordered by (size, value) as (A, B), |A| <= |B|, Jaccard >= t needs an
    overlap of at least 2t/(1+t)|A| and at least t|B|; so A is indexed with its
    first |A| - ceil(2t/(1+t)|A|) + 1 trigrams and B probes with its first
    |B| - ceil(t|B|) + 1, both in the global rarity order. The candidate join is
    spread over the session's parallelism, because it compares far more pairs than it
    has rows: the probing texts of a frequent trigram are dealt over several parts, and
    the indexed ones go to each of them.

    Only pairs that are similar leave that join. Each is found at the first trigram that
    both have, and bits of the trigrams rule out most of the others before their sets are
    compared: a bit differs only if a trigram does, and similar sets differ in at most
    (1-t)/(1+t) of their trigrams together."""
    t = float(threshold)
    spark = values.sparkSession
    parts = spark.sparkContext.defaultParallelism
    sets = (values.select(F.col(col).alias("v")).filter(F.col("v").isNotNull()).distinct()
            .select("v", trigrams(F.col("v")).alias("g")).withColumn("n", F.size("g")).filter(F.col("n") > 0))
    freq = sets.select(F.explode("g").alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    code = F.xxhash64("tok")
    one_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(code, F.lit(64)).cast("int"))
    bits = [F.bit_xor(F.when(F.pmod(F.shiftright(code, 6), F.lit(BIT_WORDS)) == k, one_bit).otherwise(0)).alias(f"bits{k}") for k in range(BIT_WORDS)]
    words = [f"bits{k}" for k in range(BIT_WORDS)]
    ranked = (sets.select("v", "n", F.explode("g").alias("tok")).join(freq, "tok")
              .groupBy("v", "n").agg(F.array_sort(F.collect_list(F.struct("df", "tok"))).alias("ordered"), *bits))
    n = F.col("n")
    probe_len = (n - F.ceil(n * F.lit(t) - F.lit(_EPS)) + 1).cast("int")
    index_len = n - F.ceil(n * F.lit(2 * t / (1 + t)) - F.lit(_EPS)) + 1
    tokens = (ranked.withColumn("first", F.slice("ordered", F.lit(1), probe_len))
              .select("v", "n", *words, F.col("first.tok").alias("first"), F.posexplode("first").alias("i", "e"))
              .select("v", "n", *words, "first", F.col("e.tok").alias("tok"), F.ceil(F.col("e.df") / F.lit(ROWS_PER_PART)).cast("int").alias("parts"),
                      (F.col("i") < index_len).alias("in_index")))
    a = (tokens.filter("in_index").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
         .repartition(parts, "tok", "part").alias("a"))
    b = (tokens.withColumn("part", F.pmod(F.hash("v"), F.col("parts"))).repartition(parts, "tok", "part").alias("b"))
    shorter_first = (F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.v") < F.col("b.v")))
    differing = sum(F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in words)
    few_differ = differing <= (F.col("a.n") + F.col("b.n")) * F.lit((1 - t) / (1 + t)) + F.lit(_EPS)
    comparable = shorter_first & (F.col("b.n") * F.lit(t) <= F.col("a.n") + F.lit(_EPS)) & few_differ
    found = a.join(b, (F.col("a.tok") == F.col("b.tok")) & (F.col("a.part") == F.col("b.part"))
                   & F.when(comparable, F.array_intersect("a.first", "b.first")[0] == F.col("a.tok")))
    # As an element of a list the similarity stays out of the join's condition, where every pair would pay for it.
    scored = found.select(F.least("a.v", "b.v").alias("a"), F.greatest("a.v", "b.v").alias("b"),
                          F.explode(F.array(similarity_of_sets(trigrams("a.v"), trigrams("b.v")))).alias("similitud"))
    return scored.filter(F.col("similitud") >= F.lit(t))


def deletion_keys(c) -> F.Column:
    """The string and every string obtained by deleting one character."""
    c = F.col(c) if isinstance(c, str) else c
    dels = F.transform(F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))),
                       lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.concat(F.array(c), F.when(F.length(c) > 0, dels).otherwise(F.array().cast("array<string>"))))


def edit_one_self_join(values: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``; rows (a, b) with a < b at Levenshtein distance exactly 1."""
    vals = values.select(F.col(col).alias("v")).filter(F.col("v").isNotNull()).distinct()
    keyed = vals.select("v", F.explode(deletion_keys("v")).alias("k"))
    a, b = keyed.alias("a"), keyed.alias("b")
    cand = (a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.v") < F.col("b.v")))
            .select(F.col("a.v").alias("a"), F.col("b.v").alias("b")).distinct())
    return cand.filter(F.levenshtein("a", "b", 1) == 1)
