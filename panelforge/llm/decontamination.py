"""Benchmark passages in documents, found by SimHash over item-sized windows.

A benchmark item is compared with windows of its own length, wherever they start.
A window like an item lacks few of its shingles, so it holds one of the item's
rarest; around those, every window that holds enough of the item's shingles is
fingerprinted.  A fingerprint within the radius of the item's agrees with it in at
least one of ``radius + 1`` blocks of bits; such windows are then compared
on their weighted shingles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.text import SPACE, stored

_BITS = 64


@dataclass(frozen=True)
class LeakSettings:
    """``width`` words a shingle; ``similarity`` the least weighted similarity.

    At similarity 0.8 two fingerprints differ in about 10 of 64 bits; a radius
    of 23 leaves out fewer than one such pair in 100,000.  ``block_shingles``
    bounds the benchmark shingles broadcast at a time.  Which shingles are
    rare is judged by about ``sample_docs`` documents; it affects speed only.
    """

    width: int = 5
    similarity: float = 0.8
    radius: int = 23
    block_shingles: int = 2_000_000
    sample_docs: int = 2000


def plain_words(text: Column) -> Column:
    """Lower-cased words without punctuation, which copies often change."""
    bare = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\x20\x09-\x0D]+", "")
    return F.filter(F.split(bare, SPACE), lambda w: w != "")


def _shingles(tokens: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words; a shorter text is one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - (width - 1), F.lit(1)))
    return F.when(F.size(tokens) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, width))))


def _fingerprint(shingles: Column) -> Column:
    """Bits of a SimHash, as an array: set where most shingles, repeats counted, have it set."""
    votes = lambda i: F.aggregate(shingles, F.lit(0), lambda a, h: a + 2 * F.getbit(h, i).cast("int") - 1)
    return F.transform(F.sequence(F.lit(0), F.lit(_BITS - 1)), lambda i: (votes(i) > 0).cast("int"))


def _blocks(bits: Column, radius: int) -> Column:
    """The fingerprint cut into ``radius + 1`` blocks, each with its number."""
    n = min(radius + 1, _BITS)
    cuts = [round(i * _BITS / n) for i in range(n + 1)]
    return F.array(*(F.xxhash64(F.lit(i), F.slice(bits, a + 1, b - a)) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def _overlap(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists, repeats as weights."""
    count = lambda x, s: F.size(F.filter(x, lambda y: y == s))
    both = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda t, s: t + F.least(count(a, s), count(b, s)))
    return both / (F.size(a) + F.size(b) - both)


def _rarest(items: DataFrame, common: DataFrame, similarity: float) -> DataFrame:
    """So many of each item's rarest shingles that any window like the item holds one: ``item_id``, ``size``, ``shingle``."""
    single = items.select("item_id", "size", F.explode("item_shingles").alias("shingle")).groupBy("item_id", "size", "shingle").agg(
        F.count("*").alias("times")
    )
    shared = single.groupBy("shingle").agg(F.count("*").alias("of_items"))
    rated = single.join(shared, "shingle").join(common, "shingle", "left")
    order = Window.partitionBy("item_id", "size").orderBy(F.coalesce("of_docs", F.lit(0)), "of_items", "shingle")
    before = F.coalesce(F.sum("times").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rated.withColumn("before", before).where(F.col("before") <= F.col("size") - _enough(F.col("size"), similarity)).select("item_id", "size", "shingle")


def _enough(size: Column, similarity: float) -> Column:
    """Fewest shingles of an item of ``size`` that a window as similar as that holds."""
    return F.ceil(size * similarity - 1e-9).cast("int")


def _dense_starts(matches: Column, size: Column, enough: Column) -> Column:
    """Starts of the windows of ``size`` that begin or end with a match and hold ``enough`` of them.

    ``matches`` are positions in order.  The most similar window is among these:
    any other one can be moved until it begins or ends with a match and loses none.
    """
    within = lambda far: F.coalesce(F.abs(far) < size, F.lit(False))
    begin = F.filter(matches, lambda p, i: within(F.get(matches, i + enough - 1) - p))
    end = F.filter(matches, lambda p, i: within(F.when(i >= enough - 1, p - F.get(matches, F.greatest(i - enough + 1, F.lit(0))))))
    return F.array_distinct(F.concat(begin, F.transform(end, lambda p: p - size + 1)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings(), id_col: str = "doc_id",
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a passage like a benchmark item.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``similarity`` of the best window and ``start``, its first word's position.
    Windows of the item's length are compared from every start; at a
    document's ends they are cut (a negative ``start`` is a cut beginning).  The order of sentences
    matters little, as only words within a shingle must follow each other.
    Items and documents without words match nothing, and those shorter than a shingle only each other; rows without an id are
    ignored; of repeated rows one result is returned.  Other columns are
    ignored.  An empty table on either side gives an empty result.  A very long text
    costs as much as its words in many texts.

    Documents are scanned once per block of benchmark shingles, which is
    broadcast and whose size is set beforehand.  One shuffle of the texts then
    fetches the surroundings of the shingles found.
    """
    width = settings.width
    # Words get a step of their own wherever shingles are made of them, or each shingle would split the text again.
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item_id"), plain_words(F.col(item_text_col)).alias("tokens"))
    items = items.select("item_id", _shingles(F.col("tokens"), width).alias("item_shingles")).where("item_shingles IS NOT NULL")
    items = items.select("*", F.size("item_shingles").alias("size"), _fingerprint(F.col("item_shingles")).alias("item_bits")).distinct()
    items = stored(items.withColumn("item_key", F.monotonically_increasing_id()), "items")

    words = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), plain_words(F.col(text_col)).alias("tokens"))
    share = min(1.0, settings.sample_docs / max(docs.count(), 1))
    sampled = docs.sample(share, seed=11).select(plain_words(F.col(text_col)).alias("tokens"))
    sampled = sampled.select(F.explode(_shingles(F.col("tokens"), width)).alias("shingle"))
    known = items.select(F.explode("item_shingles").alias("shingle")).distinct()
    # At most as many rows as the sample has words.
    common = sampled.join(known, "shingle", "left_semi").groupBy("shingle").agg(F.count("*").alias("of_docs"))
    rare = stored(_rarest(items.withColumn("item_id", F.col("item_key")), common, settings.similarity), "rare-shingles")
    n_blocks = max(1, -(-rare.count() // settings.block_shingles))

    at = words.select("doc_id", F.posexplode(_shingles(F.col("tokens"), width)).alias("position", "shingle"))
    spans = None
    for block in range(n_blocks):
        seeds = rare.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).withColumnRenamed("item_id", "item_key")
        # Shingles found near each other are looked at together.
        near = at.join(F.broadcast(seeds), "shingle").groupBy("doc_id", "item_key", "size", F.floor(F.col("position") / F.col("size")).alias("tile")).agg(
            F.greatest(F.min("position") - F.col("size") + 1, F.lit(0)).alias("first"), (F.max("position") + F.col("size") - 1).alias("last")
        )
        spans = near if spans is None else spans.unionByName(near)
    spots = stored(spans, "spans").groupBy("doc_id").agg(F.collect_set(F.struct("item_key", "first", "last")).alias("spots"))
    # Hits grow with the corpus, so they are never broadcast; the texts are cut into words after the join.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(spots.hint("merge"), "doc_id")
    near = texts.select("doc_id", plain_words(F.col("text")).alias("tokens"), "spots").select("doc_id", "tokens", F.explode("spots").alias("spot"))
    near = near.select("doc_id", "spot.*", F.slice("tokens", F.col("spot.first") + 1, F.col("spot.last") - F.col("spot.first") + width).alias("part"))
    near = near.select("doc_id", "item_key", "first", "last", _shingles(F.col("part"), width).alias("around")).join(items, "item_key")
    matches = F.filter(F.sequence(F.lit(0), F.size("around") - 1), lambda i: F.array_contains("item_shingles", F.get("around", i)))
    near = near.withColumn("matches", matches).withColumn(
        "begin", F.explode(_dense_starts(F.col("matches"), F.col("size"), _enough(F.col("size"), settings.similarity)))
    )
    # Where the surroundings end before the document does, the windows of another shingle take over.
    ends = F.col("first") + F.size("around") <= F.col("last")
    inside = ((F.col("begin") >= 0) | (F.col("first") == 0)) & ((F.col("begin") + F.col("size") <= F.size("around")) | ends)
    left = F.greatest("begin", F.lit(0))
    window = near.where(inside).select(
        "doc_id", "item_id", "item_key", "item_shingles", "item_bits", (F.col("first") + F.col("begin")).alias("start"),
        F.slice("around", left + 1, F.col("begin") + F.col("size") - left).alias("shingles"),
    )
    window = stored(window.dropDuplicates(["doc_id", "item_key", "start"]), "windows")
    window = window.withColumn("bits", _fingerprint(F.col("shingles")))
    # Fingerprints within the radius agree in a block.
    differ = F.aggregate(F.zip_with("bits", "item_bits", lambda a, b: (a != b).cast("int")), F.lit(0), lambda t, x: t + x)
    blocks = F.arrays_overlap(_blocks(F.col("bits"), settings.radius), _blocks(F.col("item_bits"), settings.radius))
    close = window.where(blocks).where(differ <= settings.radius)
    similar = close.select("doc_id", "item_id", "start", _overlap(F.col("shingles"), F.col("item_shingles")).alias("similarity"))
    return similar.where(F.col("similarity") >= settings.similarity).groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start")
    )
