"""Prepare a document table for training: from raw documents to subword ids.

STAGES lists the steps in order. Each takes (spark, docs, data_dir), docs having the
columns of the documents table, and returns what stays; the last returns subword ids.
run() applies them to the documents of a data folder and writes each step's result to
the session's shared checkpoint folder before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm.corpus import table
from claustro.llm.decontamination import find_leaks
from claustro.llm.language_id import UNDETERMINED, predict_language, trained_on
from claustro.llm.line_dedup import drop_repeated_lines
from claustro.llm.near_duplicates import near_duplicate_groups
from claustro.llm.piece_encoding import encode_texts, model_bytes
from claustro.session import scratch_path

#: A document whose likeliest language is less probable than this is in none of them.
LEAST_LANGUAGE_SCORE = 0.3
#: A document of which less than this is new goes: two texts of one length that are 0.8 similar each have a ninth of their own.
LEAST_NEW = 1 / 9


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach; those without a letter go."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = predict_language(rows, trained_on(docs), keep=("row",))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents hold; those of which hardly anything is left go.

    What stays of a near copy would be its few changed lines, which are no text."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    kept = drop_repeated_lines(rows, keep=("row",)).where(
        F.col("kept").rlike(r"\S") & (F.length("kept") >= LEAST_NEW * F.length("row.text")))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    copies = near_duplicate_groups(docs).where("doc_id != group_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Subword ids of every document, with the source bytes that each piece ends at."""
    return encode_texts(docs, model_bytes()).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("subword ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of data_dir after all stages."""
    docs, before = table(spark, data_dir, "documents"), None
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:  # this run wrote it and nothing reads it any more
            folder = spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        before = path
    return docs
