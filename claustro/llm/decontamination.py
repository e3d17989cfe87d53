"""Benchmark questions in training text, also where their values were changed.

Texts become templates: numbers, names and units turn into typed placeholders. A leaked
question then has the same template whatever was put in its slots. All windows of a few
template words, of documents and of benchmark items, meet in a hash join. Where enough of
an item's windows lie together the slots are checked: one value of the item must stand for
one value in the document throughout, as in a re-parameterised question, and not for
different ones, as in text that is only alike in form.

Short items are common turns of phrase as templates, so they are reported only as they
are: word for word, and the shortest only as a sentence or line of their own.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm.components import checkpointed
from claustro.llm.corpus import table

#: Words in a window, and the share of an item's windows that a leak holds.
WINDOW_WORDS, COVERAGE = 5, 0.5
#: Items' windows up to this number (about 30 MB) are sent to all tasks; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

#: Units of measure that may follow a number.
UNITS = ("km", "m", "cm", "mm", "kg", "g", "mg", "l", "ml", "h", "min", "s", "ms", "hours?", "minutes?", "seconds?", "days?", "weeks?",
         "months?", "years?", "miles?", "feet", "inches", "pounds?", "dollars?", "euros?", "percent", "degrees?")
_PLACEHOLDERS = ("0", "0u", "1")


def plain_words(text: Column) -> Column:
    """A text's words in lower case, without punctuation."""
    bare = F.regexp_replace(text, r"[^\p{L}\p{N}\s]+", "")
    return F.filter(F.split(F.lower(bare), r"\s+"), lambda w: w != "")


def template_words(text: Column) -> Column:
    """The same words with placeholders: 0 for numbers, 0u for units after one, 1 for names (capitals within a sentence)."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},] )\p{Lu}[\p{L}]+", "1")
    bare = F.regexp_replace(named, r"[^\p{L}\p{N}\s]+", "")
    numbers = F.regexp_replace(F.lower(bare), r"\b(?!1\b)\p{N}+|(?<=\p{N})1\b", "0")
    units = F.regexp_replace(numbers, rf"(?<=\b0 )(?:{'|'.join(UNITS)})\b", "0u")
    return F.filter(F.split(units, r"\s+"), lambda w: w != "")


def _windows(name: str, size: int) -> Column:
    """Hashes of the windows that begin at every word of an array column, with their place.

    It takes a column's name, because an expression would be worked out anew for each window.
    """
    words = F.col(name)
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
        k.alias("at"), F.xxhash64(F.slice(words, k + 1, size)).alias("key"))))


def whole_sentences(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items (item, item_words) that a sentence or line of docs (id, text) consists of: (id, item)."""
    sentences = docs.select("id", F.explode(F.split("text", r"[.!?:;\n\r]+")).alias("sentence"))
    return (sentences.where(F.size(F.split(F.trim("sentence"), r"\s+", 2 * WINDOW_WORDS)) < 2 * WINDOW_WORDS)
            .select("id", plain_words(F.col("sentence")).alias("item_words")).join(items, "item_words").select("id", "item").distinct())


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, coverage: float = COVERAGE, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Benchmark items in docs: (id, item, coverage, changed), changed telling whether slot values differ.

    coverage is the share of the item's windows found near each other. An item of under
    2 * window - 1 words must be there word for word, and one shorter than a window as a
    sentence or line of its own. Items without words are left out, as are rows of either
    table with a null id or text. Repeated rows are reported once.
    """
    items = items.select(F.col(item_col).alias("item"), F.col("text")).where("item is not null and text is not null").distinct()
    items = checkpointed(items.select("item", plain_words(F.col("text")).alias("item_words"), template_words(F.col("text")).alias("item_template"))
                         .where(F.size("item_words") > 0))
    item_windows = items.select("item", F.size("item_template").alias("length"), F.explode(_windows("item_template", window)).alias("w"))
    item_windows = checkpointed(item_windows.select("item", "length", F.col("w.at").alias("item_at"), F.col("w.key").alias("key")))
    small = item_windows.count() <= BROADCAST_WINDOWS
    looked_up = F.broadcast if small else (lambda rows: rows)

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    matches = checkpointed(docs.select("id", template_words(F.col("text")).alias("template"))
                           .select("id", F.explode(_windows("template", window)).alias("w"))
                           .select("id", F.col("w.at").alias("at"), F.col("w.key").alias("key")).join(looked_up(item_windows), "key"))
    short = F.col("length") < 2 * window - 1
    every = F.col("length") - (window - 1)
    needed = F.when(short, every).otherwise(coverage * every)
    lines = matches.groupBy("id", "item", "length", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("places"))
    # Words put in or left out shift what follows, so an item may lie on several lines. Those of a stretch as long as the
    # item count together, each window once; stretches overlap by half. Slots are
    # checked on every line that holds enough windows by itself, or else on the longest: one place may be a leak, another not.
    half = F.ceil(F.col("length") / 2)
    stretch = F.floor(F.col("shift") / half)
    distinct = lambda lists: F.size(F.array_distinct(F.flatten(F.collect_list(lists))))
    found = (lines.withColumn("stretch", F.explode(F.array(stretch - 1, stretch))).groupBy("id", "item", "length", "stretch")
             .agg(F.least(distinct(F.col("places")), distinct(F.transform("places", lambda p: p + F.col("shift")))).alias("n"),
                  F.max(F.size("places")).alias("longest"),
                  F.collect_list(F.struct(F.size("places").alias("n"), "shift", F.array_min("places").alias("first"), F.array_max("places").alias("last"))).alias("lines"))
             .withColumn("coverage", F.col("n") / every).where(F.col("n") >= needed)
             .withColumn("best", F.explode("lines")).drop("lines")
             .where(F.col("best.n") >= F.when(short, every).otherwise(F.least(F.col("longest"), needed))))
    suspects = checkpointed(docs.join(found.select("id").distinct(), "id", "left_semi").distinct()
                            .select("id", plain_words(F.col("text")).alias("words"), template_words(F.col("text")).alias("template")))
    size = F.col("best.last") - F.col("best.first") + window
    part = lambda words, at: F.slice(words, at + 1, size)
    slots = F.filter(F.arrays_zip(part(F.col("item_words"), F.col("best.first")).alias("a"), part(F.col("words"), F.col("best.first") + F.col("best.shift")).alias("b"),
                                  part(F.col("item_template"), F.col("best.first")).alias("t"),
                                  part(F.col("template"), F.col("best.first") + F.col("best.shift")).alias("u")),
                     lambda s: s["t"].isin(*_PLACEHOLDERS) & (s["t"] == s["u"]))
    pairs = F.array_distinct(F.transform("slots", lambda s: F.struct(s["a"], s["b"])))
    changed = F.exists("slots", lambda s: s["a"] != s["b"])
    leaks = (found.join(items, "item").join(suspects, "id").select("id", "item", "coverage", short.alias("short"), slots.alias("slots"))
             .where((F.size(pairs) == F.size(F.array_distinct(F.transform("slots", lambda s: s["a"])))) & ~(F.col("short") & changed))
             .groupBy("id", "item").agg(F.max("coverage").alias("coverage"), F.bool_and(changed).alias("changed")))
    tiny = items.where(F.size("item_template") < window).select("item", "item_words")
    if not tiny.isEmpty():
        leaks = leaks.union(whole_sentences(docs, tiny).select("id", "item", F.lit(1.0), F.lit(False)))
    return leaks.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "changed")


def benchmark_leaks_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, and which."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
