"""Reading the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm.components import stored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """docs (id, text) without null ids; rows that share an id become one, their different texts joined by a space."""
    docs = docs.where("id is not null").select("id", "text")
    again = stored(docs.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("id"))
    if again.isEmpty():
        return docs
    joined = docs.join(again, "id").groupBy("id").agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text"))
    return docs.join(again, "id", "left_anti").union(joined)
