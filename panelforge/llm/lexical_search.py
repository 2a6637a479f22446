"""Ranked lexical search: the documents that share the most telling terms with a query.

Queries are worked off term by term, the rarest term first.  A document gets an
accumulator when a term first meets it.  Once the terms still to come can't lift
a new document to the k-th best score so far, no further accumulators are made;
those that exist are updated to the end, so every listed score is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.text import stored

# Terms are runs of digits, letters and everything beyond ASCII; only A-Z have small forms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class RankSettings:
    """``k`` documents are listed for each query.

    ``block_terms`` bounds the terms of the queries that are held in memory and
    answered at a time; each block reads the documents once.
    """

    k: int = 50
    block_terms: int = 200_000


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Offsets of each text's terms, and the terms of all texts one after another."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES) if data else b"")
    parts = pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, plain], offset=texts.offset))
    terms = parts.flatten()
    real = np.asarray(pc.not_equal(terms, ""))
    before = np.concatenate([[0], np.cumsum(real)])
    at = np.asarray(parts.offsets)
    return before[at - at[0]], terms.filter(pa.array(real))


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(query_id, term)``, each pair once."""
    id_type = queries.select(F.col(id_col)).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, terms = split_terms(batch.column(1))
            owner = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(offsets)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), terms], ["query_id", "term"])

    texts = queries.select(F.col(id_col).alias("query_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"query_id {id_type}, term string").distinct()


def _count_terms(docs: DataFrame, vocabulary: pa.Array, rows: int = 1000) -> DataFrame:
    """Each document's number of terms, and how often it holds each term of ``vocabulary``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                offsets, terms = split_terms(part.column(1))
                code = terms.dictionary_encode()
                known = np.asarray(pc.fill_null(pc.index_in(code.dictionary, vocabulary), -1), np.int64)
                term = known[np.asarray(code.indices)] if len(known) else np.zeros(0, np.int64)
                owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))[term >= 0]
                pairs, counts = np.unique(owner * len(vocabulary) + term[term >= 0], return_counts=True)
                ends = np.concatenate([[0], np.cumsum(np.bincount(pairs // len(vocabulary), minlength=part.num_rows))])
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v)) for v in (pairs % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(offsets)), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(run, f"doc_id {id_type}, n bigint, terms array<bigint>, counts array<bigint>")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by id."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[enough], scores[enough]
    by = np.lexsort((ids, -scores))[:k]
    return ids[by], scores[by]


class TermAtATime:
    """Best documents of each query among all documents seen so far.

    ``queries`` holds each query's term numbers, rarest first; ``weights`` those of all terms.
    """

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, k: int):
        self.queries, self.weights, self.k = queries, weights, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def see(self, ids: np.ndarray, m: np.ndarray, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Rank more documents: their ids, length factors, and terms with counts, listed document by document."""
        doc = np.repeat(np.arange(len(ids)), np.diff(offsets))
        gain = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * m[doc]))
        by = np.argsort(terms, kind="stable")
        doc, gain = doc[by], gain[by]
        ends = np.searchsorted(terms[by], np.arange(len(self.weights) + 1))
        most = np.zeros(len(self.weights), np.int64)
        held = np.flatnonzero(np.diff(ends))
        if len(held):
            most[held] = np.maximum.reduceat(gain, ends[held])
        for q, query in enumerate(self.queries):
            query = query[most[query] > 0]
            if len(query):
                self.best[q] = self._rank(ids, doc, gain, ends, query, most[query], self.best[q])

    def _rank(self, ids, doc, gain, ends, query, most, best) -> tuple[np.ndarray, np.ndarray]:
        to_come = np.cumsum(most[::-1])[::-1].tolist()
        score = np.zeros(len(ids), np.int64)
        least = int(best[1][-1]) if len(best[1]) == self.k else 1
        if to_come[0] < least:
            return best
        making = True
        for term, rest in zip(query.tolist(), to_come):
            if making:
                if rest < to_come[0] - rest and len(ids) >= self.k:
                    least = max(least, int(np.partition(score, -self.k)[-self.k]))
                making = rest >= least
            at = slice(ends[term], ends[term + 1])
            met, more = doc[at], gain[at]
            if not making:
                known = score[met] > 0
                met, more = met[known], more[known]
            score[met] += more
        found = np.flatnonzero(score >= least)
        return _best(np.concatenate([best[0], ids[found]]), np.concatenate([best[1], score[found]]), self.k)


def _ranked(postings: DataFrame, names: pa.Array, queries: list[np.ndarray], weights: np.ndarray, k: int, query_type: str) -> DataFrame:
    """Each task's best documents of every query."""
    id_type = postings.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = TermAtATime(queries, weights, k)
        id_field = pa.int64()
        for batch in batches:
            ids, m, terms, counts = batch.columns
            id_field = ids.type
            offsets = np.asarray(terms.offsets)
            search.see(ids.to_numpy(zero_copy_only=False), np.asarray(m), offsets - offsets[0], np.asarray(terms.flatten()), np.asarray(counts.flatten()))
        for q, (ids, scores) in enumerate(search.best):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(np.full(len(ids), q))), pa.array(ids, id_field), pa.array(scores)], ["query_id", "doc_id", "score"]
                )

    return postings.mapInArrow(run, f"query_id {query_type}, doc_id {id_type}, score bigint")


def rank_documents(
    docs: DataFrame, queries: DataFrame, settings: RankSettings = RankSettings(), id_col: str = "doc_id",
    text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term weighs more the fewer documents hold it; in a document it counts by
    its share of the words around it, so long documents have no advantage.  All
    scores are whole numbers, the same on every machine.  Documents that share
    no term with a query aren't listed; equal scores go by the smaller id.

    Documents without an id count in the statistics but can't be listed;
    repeated rows are documents of their own.  Rows of ``queries`` with the same
    id are one query.  Texts without terms, NULL ones too, match nothing, and an
    empty table on either side gives an empty result.  Other columns are ignored.

    Each block of queries reads the documents once; what is kept of them, their
    counts of query terms, is written to the shared work folder.
    """
    wanted = stored(_query_terms(queries, query_col, query_text_col), "query-terms")
    query_type = wanted.schema["query_id"].dataType.simpleString()
    blocks = max(1, -(-wanted.count() // settings.block_terms))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for block in range(blocks):
        # At most about block_terms rows, unless a single query has more.
        rows = wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        vocabulary = pc.unique(rows["term"].combine_chunks())
        postings = stored(_count_terms(texts, vocabulary), "postings")
        n, total = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        n, total = n or 0, total or 0
        held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        df = np.zeros(len(vocabulary), np.int64)
        df[np.asarray(held["term"])] = np.asarray(held["count"])
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)

        names = rows["query_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        term = np.asarray(pc.index_in(rows["term"].combine_chunks(), vocabulary), np.int64)
        owner = np.asarray(names.indices, np.int64)
        by = np.lexsort((term, df[term], owner))
        split = np.split(term[by], np.cumsum(np.bincount(owner, minlength=len(names.dictionary)))[:-1])
        # Exact also where 50 * n * documents exceeds 64 bits.
        m = F.expr(f"50 + (cast(50 as decimal(20, 0)) * n * {n}) div {max(total, 1)}")
        known = postings.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).select("doc_id", m.alias("m"), "terms", "counts")
        best = _ranked(known, names.dictionary, split, weights, settings.k, query_type)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= settings.k)
    return ranked.select("query_id", "rank", "doc_id", "score")
