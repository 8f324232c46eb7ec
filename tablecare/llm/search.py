"""Rank all documents for each of a set of items by the words they share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecare.llm.document_tree import DocumentTree, Query
from tablecare.llm.words import pieces
from tablecare.session import materialize

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are put in lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
ITEMS_AT_ONCE = 1000
FIRST_DOCS = 20_000


def _terms(text: bytes | None) -> Iterator[list[bytes]]:
    return (piece.split() for piece in pieces((text or b"").translate(TERM_BYTES)))


def _restricted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: each document's length in terms, and how often it holds those of ``numbers``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.large_binary()):
                n, held = 0, Counter()
                for words in _terms(text.as_py()):
                    n += len(words)
                    held.update(filter(numbers.__contains__, words))
                rows.append((n, [numbers[w] for w in held], list(held.values())))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:])]], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        restrict, "doc_id long, n long, terms array<int>, counts array<long>")


def _searched(vectors: DataFrame, queries: list[Query], ranks: np.ndarray, norm: tuple[int, int], top: int, floors: dict[int, int]) -> DataFrame:
    """``(item_id, doc_id, score)``: for each task's documents the ``top`` best per item that reach the item's floor."""
    docs, length = norm

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentTree]:
        for batch in batches:
            ids, n = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
            starts = batch["terms"].offsets.to_numpy().astype(np.int64)
            starts, base = starts - starts[0], starts[0]
            terms = ranks[batch["terms"].values.to_numpy()[base:base + starts[-1]]]
            counts = batch["counts"].values.to_numpy()[base:base + starts[-1]]
            order = np.lexsort((terms, np.repeat(np.arange(len(ids)), np.diff(starts))))
            norms = 50 + np.array([50 * int(x) * docs // length for x in n], np.int64)
            yield DocumentTree(ids, norms, starts, terms[order], counts[order], len(ranks))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q.item_id: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in queries}
        for tree in trees(b for b in batches if b.num_rows):
            for q in queries:
                ids, scores = best[q.item_id]
                least = int(scores.min()) if len(scores) == top else 1
                best[q.item_id] = tree.best(q, top, ids, scores, max(floors.get(q.item_id, 1), least))
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id long, doc_id long, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _best_for(docs: DataFrame, items: list, top: int) -> DataFrame:
    texts = {i["item_id"]: {w for words in _terms((i["text"] or "").encode()) for w in words} for i in items}
    numbers = {w: i for i, w in enumerate(sorted(set().union(*texts.values())))}
    vectors = materialize(_restricted(docs.filter("doc_id IS NOT NULL"), numbers), "restricted-documents")
    docs_with_terms, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(numbers), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the items
        held[row["term"]] = row["count"]
    ranks = np.empty(len(numbers), np.int64)
    ranks[np.argsort(-held, kind="stable")] = np.arange(len(held))
    weight = [floor(1000 * log((2 * docs_with_terms + 2) / (2 * int(df) + 1))) for df in held]
    queries = [Query(item, ranks[at], np.array([weight[i] for i in at], np.int64))
               for item, words in texts.items() if (at := [numbers[w] for w in sorted(words) if held[numbers[w]]])]

    # The last of the best among some documents is a floor for all, below which nothing need be kept.
    search = lambda rows, floors: _searched(rows, queries, ranks, (docs_with_terms, max(length, 1)), top, floors)
    share = F.lit(2.0 ** 63) * min(1.0, FIRST_DOCS / max(docs_with_terms, 1))
    first = _ranked(search(vectors.filter(F.abs(F.xxhash64("doc_id").cast("double")) <= share), {}), top)
    floors = {r["item_id"]: r["score"] for r in first.filter(F.col("rank") == top).select("item_id", "score").collect()}
    return _ranked(search(vectors, floors), top).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``: item_id, rank, doc_id, score.

    Every term that an item and a document share adds its weight, which is
    higher for terms of few documents, times a factor that grows with its
    count in the document and shrinks with the document's length.  Documents
    that share nothing of weight are not listed; equal scores go by id.

    Null texts have no terms.  Rows without an id are left out.  A document
    repeated in ``docs`` counts and is listed each time; items that repeat an
    id are taken as one with all their terms.  Items are worked off in blocks
    of a thousand, each against all documents.
    """
    items = items.filter("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    if not blocks:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [_best_for(docs, items.filter(block == b).collect(), top) for b in range(blocks)])
