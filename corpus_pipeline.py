"""Prepares a document corpus for training, stage by stage.

``STAGES`` lists the stages in order; each takes ``(spark, docs, data_dir)``,
works on all that the previous stage kept and returns the documents it keeps.
``run`` applies them to ``documents`` of a folder and writes each stage's
result under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import decontamination, mixing, near_duplicates, quality_model, reports, sharding
from panelforge.llm.text import free_name, stored


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of each row, and its name: the id where all are distinct, else a stored number."""
    name, key = free_name(docs, "_row"), F.col("doc_id").cast("long")
    rows, ids = docs.agg(F.count("*"), F.countDistinct(key)).first()
    if rows == ids:
        return docs.withColumn(name, key), name
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "rows"), name


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Like in all stages, columns that aren't used here may have any name and come
    through unchanged, NULL and empty texts are judged like others, and an empty table stays empty.
    """
    model, score = quality_model.fit_quality_model(docs, reports.table(spark, data_dir, "labels")), free_name(docs, "_quality")
    scored = quality_model.score_quality(docs, model, score_col=score)
    return scored.where(F.col(score) >= reports.GOOD_SCORE).drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Every row is a document of its own, also if it has no id or repeats one.
    """
    rows, key = _with_row_key(docs)
    groups = near_duplicates.near_duplicates(rows, id_col=key).select(F.col("doc_id").alias(key), F.col("component_id").alias("group"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("row")))
    kept = rows.select(key, "doc_id").join(groups, key).groupBy("group").agg(first.alias("first")).select(F.col("first.row").alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    rows, key = _with_row_key(docs)
    leaks = decontamination.find_leaks(rows, reports.table(spark, data_dir, "benchmark"), id_col=key)
    return rows.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    rows, key = _with_row_key(docs)
    times = free_name(rows, "_copies")
    copies = mixing.mix_sources(rows, id_col=key).select(F.col("doc_id").alias(key), F.col("copies").alias(times))
    taken = rows.join(copies, key).where(F.col(times) > 0)
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias(times)).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document and its place in the shard."""
    return sharding.shard_by_bytes(docs, 16)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again."""
    docs = reports.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
