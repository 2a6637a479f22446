"""Near-duplicate documents by SetSketch registers.

Every distinct shingle set gets a SetSketch: per register, the smallest of
its shingles' exponentially distributed hash values, kept as the integer part
of its logarithm.  Sketches merge by the register-wise maximum, and similar
sets agree in many registers.  Sets that share a band of registers become
candidates; a joint likelihood over all registers discards the clearly
dissimilar ones, and the rest are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.text import column_values, stored


@dataclass(frozen=True)
class SketchSettings:
    """``width`` words a shingle; ``percent`` the least similarity of a link.

    With 40 bands of 6 registers, a pair at similarity 0.8 shares no band with
    probability 5e-6, and a more similar pair with less.
    """

    width: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    base: float = 1.001
    rate: float = 20.0
    seed: int = 7

    @property
    def registers(self) -> int:
        return self.bands * self.rows


_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)

#: A band with at most so many pairs left to compare lists them all.
_FEW_PAIRS = 256
#: A shingle is rare in a crowd if at most so many of its sets have it.
_RARE = 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


class _WordHashes(dict):
    """64-bit hash of each word, computed once per word seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: bytes | None, width: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of lower-cased ``text``.

    ``bytes.lower`` and ``bytes.split`` treat A-Z and ASCII white space only.
    A text with fewer words is one shingle; one without words has none.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    k = min(width, len(h))
    out = np.full(len(h) - k + 1, k, np.uint64)
    for i in range(k):
        out = _mixed(out + h[i : len(h) - k + 1 + i])
    return np.unique(out)


def sketch(hashes: np.ndarray, settings: SketchSettings) -> np.ndarray:
    """SetSketch registers (uint16) of a non-empty set of hashes."""
    rng = np.random.default_rng(settings.seed)
    m = settings.registers
    a = rng.integers(0, 2**31, m, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    b = rng.integers(0, 2**32, m, dtype=np.uint32)
    x = (hashes >> _SHIFT).astype(np.uint32)
    least = np.full(m, 2**32 - 1, np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(least, (x[i : i + 2048, None] * a + b).min(axis=0), out=least)
    value = -np.log1p(-(least + 0.5) / 2.0**32) / settings.rate
    return np.clip(np.floor(1 - np.log(value) / np.log(settings.base)), 0, 65535).astype(np.uint16)


def merge_sketches(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Registers of the union of two sketched sets."""
    return np.maximum(one, other)


def band_keys(registers: np.ndarray, settings: SketchSettings) -> np.ndarray:
    """One 64-bit key per band of registers."""
    grid = registers.reshape(settings.bands, settings.rows).astype(np.uint64)
    key = np.arange(1, settings.bands + 1, dtype=np.uint64)
    for i in range(settings.rows):
        key = _mixed(key * np.uint64(65537) + grid[:, i])
    return key.view(np.int64)


def may_reach(one: np.ndarray, other: np.ndarray, n_one: int, n_other: int, settings: SketchSettings) -> bool:
    """False only where the registers all but rule out the wanted similarity.

    The joint likelihood of how many registers are larger, smaller and equal
    is compared between the wanted similarity and the best lower one; a true
    link is lost with a probability of about 1e-9.
    """
    wanted = settings.percent / 100
    if min(n_one, n_other) < wanted * max(n_one, n_other):
        return False
    counts = np.array([(one > other).sum(), (one < other).sum(), (one == other).sum()], float)
    u = n_one / (n_one + n_other)
    v, b = 1 - u, settings.base
    j = np.append(np.linspace(0, wanted, 40, endpoint=False), wanted)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (b - 1) / b) / np.log(b)
    up, down = chance(u - v * j), chance(v - u * j)
    likely = counts[0] * np.log(up) + counts[1] * np.log(down) + counts[2] * np.log(np.maximum(1 - up - down, 1e-12))
    return likely.max() - likely[-1] < 18


def _sketched(docs: DataFrame, id_col: str, text_col: str, settings: SketchSettings) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in column_values(batches):
            n, keys, regs, bands = [], [], [], []
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py(), settings.width, known)
                n.append(len(hashes))
                if len(hashes):
                    registers = sketch(hashes, settings)
                    keys.append(xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63)
                    regs.append(registers.tobytes())
                    bands.append(band_keys(registers, settings))
                else:
                    keys.append(None), regs.append(None), bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(regs, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc", "digest", "n", "node", "registers", "bands"],
            )

    return _identified(docs, id_col, text_col).mapInArrow(
        run, "doc long, digest long, n long, node long, registers binary, bands array<long>"
    )


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("doc"), text.alias("text"), F.xxhash64(text).alias("digest"))


def _confirmed(pairs: DataFrame, texts: DataFrame, settings: SketchSettings) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough, with a document of each (``rep_a``, ``rep_b``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        last, last_set = None, None
        for batch in column_values(batches):
            keep = []
            b, na, nb = (batch.column(i).to_pylist() for i in (1, 2, 3))
            for i in range(batch.num_rows):
                one, other = (np.frombuffer(batch.column(c)[i].as_py(), np.uint16) for c in (4, 5))
                if may_reach(one, other, na[i], nb[i], settings):
                    if last != b[i]:
                        last, last_set = b[i], shingle_hashes(batch.column(7)[i].as_py(), settings.width, known)
                    mine = shingle_hashes(batch.column(6)[i].as_py(), settings.width, known)
                    both = len(np.intersect1d(mine, last_set, assume_unique=True))
                    if 100 * both >= settings.percent * (len(mine) + len(last_set) - both):
                        keep.append(i)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(keep, pa.int64())) for c in (0, 1, 8, 9)], ["a", "b", "rep_a", "rep_b"]
            )

    side = lambda x: texts.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "registers", "text", "rep")))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", "n_a", "n_b", "registers_a", "registers_b", "text_a", "text_b", "rep_a", "rep_b")
        .mapInArrow(run, "a long, b long, rep_a long, rep_b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", settings: SketchSettings = SketchSettings()
) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true
    for that smallest one).  Texts that are NULL, empty or blank have no
    shingles and no links.  Rows that repeat an id count as one document: they
    share a component with the near copies of all their texts.  A row without
    an id is linked to nothing, has no ``component_id`` and is kept.  Other
    columns of ``docs`` are ignored.

    Equal shingle sets are one node, named by a hash; links between sets become
    links between documents at the end.  In each shared band, every set is first
    compared with the band's most central one, which joins a group of n copies
    with n comparisons; sets that this leaves in different components of one
    band are then compared with each other wherever a link is possible, so none
    is missed.
    """
    rows = stored(_sketched(docs, id_col, text_col, settings), "sketches")
    named = rows.where("doc IS NOT NULL AND n > 0")
    sets = named.groupBy("node").agg(F.min("doc").alias("rep"))
    member = stored(named.select("doc", "node").join(sets, "node").select("doc", "node", "rep"), "members")
    chosen = member.where("doc = rep").select("doc", "node").distinct()
    nodes = named.join(chosen, ["doc", "node"], "left_semi").dropDuplicates(["doc", "node"]).withColumnRenamed("doc", "rep")

    held = nodes.select("node", F.explode("bands").alias("key"))
    several = held.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(held.join(several, "key"), "bands")
    central = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = stored(
        shared.join(central, "node").groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("hub")), "hubs"
    )
    stars = shared.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()

    candidates = shared.select("node").distinct()
    wanted = nodes.join(candidates, "node", "left_semi").select("node", "rep", "digest", "n", "registers", "bands")
    source = _identified(docs, id_col, text_col).withColumnRenamed("doc", "rep")
    texts = stored(source.join(wanted, ["rep", "digest"]).dropDuplicates(["node"]), "candidates")

    found = stored(_confirmed(stars, texts, settings), "links")
    first = connected_components(found)
    placed = shared.join(first, "node", "left").join(hubs, "key").select(
        "key", "node", "hub", F.coalesce("component", "node").alias("component")
    )
    rest = stored(_between_components(stored(placed, "placed"), texts, settings), "rest")
    found = found.unionByName(_confirmed(rest, texts, settings)).select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b"))

    repeated = member.groupBy("doc").agg(F.min("rep").alias("lo"), F.max("rep").alias("hi")).where("lo <> hi").select("doc")
    same_id = member.join(repeated, "doc").select(F.col("doc").alias("a"), F.col("rep").alias("b"))
    component = connected_components(found.unionByName(same_id))

    placed = member.join(component.withColumnRenamed("node", "rep"), "rep", "left").groupBy("doc").agg(
        F.min(F.coalesce("component", "rep")).alias("component")
    )
    return rows.select("doc", "n").join(placed, "doc", "left").select(
        F.col("doc").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"),
        F.col("doc").eqNullSafe(F.coalesce("component", "doc")).alias("kept"),
    )


def _between_components(placed: DataFrame, texts: DataFrame, settings: SketchSettings) -> DataFrame:
    """Pairs of sets that share a band, lie in different components and may still be linked.

    ``placed`` has each band's sets with their component and the band's hub,
    with which all of them have been compared.  Within a band, the sets outside
    its largest component are paired with all others, as long as these are few.
    """
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.sum("size").alias("all"), F.max("size").alias("most")
    ).where("all > most").select("key", "main", ((F.col("all") - F.col("most")) * F.col("all") <= _FEW_PAIRS).alias("few"))
    left = placed.where("node <> hub").join(mixed, "key")
    crowds = left.where("NOT few").select(F.col("main").alias("crowd"), "node", "component").distinct()

    left = left.where("few").join(texts.select("node", "bands"), "node")
    outside = left.where("component <> main").select(
        "key", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("bands").alias("bands_a")
    )
    others = left.select("key", "main", F.col("node").alias("b"), F.col("component").alias("cb"), F.col("bands").alias("bands_b"))
    # A pair that shares several bands is taken in the first of them; two outside sets are taken once.
    same = F.filter(F.zip_with("bands_a", "bands_b", lambda x, y: F.when(x == y, x)), lambda x: x.isNotNull())
    pairs = outside.join(
        others,
        (outside["key"] == others["key"]) & (F.col("ca") != F.col("cb"))
        & ((F.col("cb") == F.col("main")) | (F.col("a") < F.col("b"))) & (F.get(same, F.lit(0)) == outside["key"]),
    ).select("a", "b")
    return pairs.unionByName(_within_crowds(stored(crowds, "crowds"), texts, settings)).distinct()


def _within_crowds(crowds: DataFrame, texts: DataFrame, settings: SketchSettings) -> DataFrame:
    """Pairs of different components in a crowd of similar sets that may be linked.

    Copies of one text share most shingles with the whole crowd and few with
    single members.  A pair either shares one of the crowd's rare shingles,
    which an equality join finds, or all it shares is common: then the smaller
    number of common shingles must be enough for a link, which few pairs reach.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in column_values(batches, 500):
            hashes = [shingle_hashes(t.as_py(), settings.width, known).view(np.int64) for t in batch.column(3)]
            at = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
            kept = [batch.column(i).take(pa.array(at)) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.concatenate(hashes))], ["crowd", "node", "component", "shingle"])

    shingles = crowds.join(texts.select("node", "text"), "node").select("crowd", "node", "component", "text").mapInArrow(
        run, "crowd long, node long, component long, shingle long"
    )
    shingles = stored(shingles, "crowd-shingles")
    held = shingles.groupBy("crowd", "shingle").agg(F.count("*").alias("sets"))
    rare = shingles.join(held.where(F.col("sets").between(2, _RARE)), ["crowd", "shingle"])
    side = lambda of, x: of.select("crowd", *(F.col(c).alias(f"{c}_{x}") for c in of.columns if c != "crowd"))
    rare = rare.select("crowd", "shingle", "node", "component")
    one, other = side(rare, "a"), side(rare, "b")
    sharing = one.join(
        other,
        (one["crowd"] == other["crowd"]) & (F.col("shingle_a") == F.col("shingle_b"))
        & (F.col("component_a") != F.col("component_b")) & (F.col("node_a") < F.col("node_b")),
    ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))

    common = shingles.join(held.where(F.col("sets") > _RARE), ["crowd", "shingle"]).groupBy("crowd", "node", "component").agg(F.count("*").alias("common"))
    common = stored(common.join(texts.select("node", "n"), "node").select("crowd", "node", "component", "common", "n"), "crowd-sets")
    enough = lambda shared, n, m: shared * (100 + settings.percent) >= settings.percent * (n + m)
    least = common.groupBy("crowd").agg(F.min("n").alias("least"))
    able = common.where("component <> crowd").join(least, "crowd").where(
        enough(F.col("common"), F.col("n"), F.greatest(F.col("least"), F.floor(F.col("n") * settings.percent / 100)))
    ).drop("least")
    one, other = side(able, "a"), side(common, "b")
    alike = one.join(
        other,
        (one["crowd"] == other["crowd"]) & (F.col("component_a") != F.col("component_b"))
        & ((F.col("component_b") == one["crowd"]) | (F.col("node_a") < F.col("node_b")))
        & enough(F.least("common_a", "common_b"), F.col("n_a"), F.col("n_b")),
    ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    return sharing.unionByName(alike)
