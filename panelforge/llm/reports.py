"""Each operator applied to a folder of corpus tables, with production settings.

Functions take ``(spark, data_dir)``; the folder holds ``documents``,
``pages``, ``benchmark``, ``labels`` and ``embeddings`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import (
    decontamination,
    html_text,
    lexical_search,
    mixing,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    sharding,
    urls,
    vector_search,
    warc,
)
from panelforge.session import fresh_folder

#: Addresses whose standing is known.
ADDRESS_RULES = (
    urls.AddressRule("block", "net/"),
    urls.AddressRule("allow", "example.net/en/"),
    urls.AddressRule("block", "example.com/de/"),
    urls.AddressRule("allow", "org/fr/"),
)

#: Documents that score lower are rejected.
GOOD_SCORE = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return urls.judge_urls(table(spark, data_dir, "pages"), ADDRESS_RULES)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by exact patterns and a trained character model."""
    docs = table(spark, data_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.fit_personal_data_model(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage like a benchmark item."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), settings=near_duplicates.SketchSettings(width=2))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16 with nearly equal bytes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    placed = sharding.shard_by_bytes(docs, 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into WARC archives and read their payload digests back."""
    path = fresh_folder(spark, "warc")
    warc.write_warc(table(spark, data_dir, "pages"), path)
    return warc.read_payload_digests(spark, path)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_quality(table(spark, data_dir, "documents"))
    base_failed = F.lit(False)
    for rule in quality_rules.base_rules():
        base_failed = base_failed | rule.fails()
    facts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*facts, base_failed.alias("base_failed"), "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw a quarter of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = quality_model.fit_quality_model(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = quality_model.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document so that sources meet their target weights."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share the most telling terms with each benchmark item."""
    ranked = lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return ranked.withColumnRenamed("query_id", "item_id")
