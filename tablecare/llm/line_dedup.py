"""Drop lines that many documents share, with an index that documents can join and leave.

The index holds an exact reference count per line key (in how many documents
the line stands) and, sharded by key, cuckoo filters of the keys that have
reached the limit.  Adding documents raises counts and puts keys that reach
the limit into the filters; removing documents lowers the counts and takes
keys that fall below it out again, so a removal undoes an addition exactly.

To clean documents, each of their distinct keys is looked up in its shard's
filter, the few that may be repeated are checked against the exact counts,
and the lines with a confirmed key go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.llm.cuckoo import FILL, MARK_BYTES, CuckooFilter
from tablecare.session import materialize

KEYS_PER_SHARD = 100_000
FILTERS = "shard long, slots binary, spare array<long>"


@dataclass(frozen=True)
class LineIndex:
    """``counts(key, docs)``, ``filters(shard, slots, spare)`` and the settings they were made with.

    A key is the hash of a line without outer white space and with A-Z in
    lower case.  ``shards`` is fixed for an index's life; give about one per
    100,000 distinct lines expected, so a shard fits one task easily.
    """

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def _keys(text: bytes | None, min_chars: int) -> Iterator[tuple[bytes, bytes | None]]:
    """Each line with its key, or with none if it is too short to be dropped."""
    for line in (text or b"").split(b"\n"):
        plain = line.strip().lower()
        long_enough = len(plain) >= min_chars and (min_chars < 2 or len(plain.decode()) >= min_chars)
        yield line, xxhash.xxh128_digest(plain) if long_enough else None


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, version, key)``, each key once a row of ``docs``; ``version`` tells texts of one id apart."""
    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([list({k for _, k in _keys(t.as_py(), min_chars) if k}) for t in texts.cast(pa.large_binary())],
                        pa.list_(pa.binary()))
    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.explode(keys("text")).alias("key"))


def new_index(spark: SparkSession, shards: int, min_docs: int = 10, min_chars: int = 1) -> LineIndex:
    return LineIndex(spark.createDataFrame([], "key binary, docs long"), spark.createDataFrame([], FILTERS),
                     shards, min_docs, min_chars)


def _changed(index: LineIndex, docs: DataFrame, step: int) -> LineIndex:
    change = (_occurrences(docs, index.min_chars).groupBy("key")
              .agg((F.count(F.lit(1)) * step).alias("docs"), F.lit(0).cast("long").alias("before")))
    both = change.unionByName(index.counts.withColumn("before", F.col("docs"))).groupBy("key").agg(
        F.sum("docs").alias("docs"), F.sum("before").alias("before"))
    merged = materialize(both, "line-counts")
    now, before = F.col("docs") >= index.min_docs, F.col("before") >= index.min_docs
    # A filter that would be too full is made anew from the exact counts, at twice the size it needs now.
    held = merged.filter(now).groupBy(_shard(index)).agg(F.count(F.lit(1)).alias("held"))
    full = index.filters.join(held, "shard").filter(F.col("held") > FILL * F.octet_length("slots") / MARK_BYTES).select("shard")
    moved = (merged.filter(now | before).select(_shard(index), "key", now.alias("joins"), before.alias("was"))
             .join(F.broadcast(full.withColumn("anew", F.lit(True))), "shard", "left")
             .filter(F.when(F.col("anew"), F.col("joins")).otherwise(F.col("joins") != F.col("was"))).select("shard", "key", "joins"))
    filters = index.filters.join(F.broadcast(full), "shard", "left_anti")

    def update(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        joins, shard = changes["joins"].astype(bool), (changes if len(changes) else old)["shard"].iloc[0]
        held = (CuckooFilter.from_bytes(old["slots"].iloc[0], old["spare"].iloc[0]) if len(old)
                else CuckooFilter.sized_for(2 * int(joins.sum())))
        held.add(changes["key"][joins].tolist())
        held.remove(changes["key"][~joins].tolist())
        return pd.DataFrame({"shard": [shard], "slots": [held.table.tobytes()], "spare": [held.spare]})

    filters = filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInPandas(update, FILTERS)
    return LineIndex(merged.filter("docs > 0").select("key", "docs"), materialize(filters, "line-filters"),
                     index.shards, index.min_docs, index.min_chars)


def _shard(index: LineIndex):
    return F.pmod(F.xxhash64("key"), F.lit(index.shards)).alias("shard")


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after the lines of ``docs`` were counted; each row counts as a document."""
    return _changed(index, docs, 1)


def remove_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index as if ``docs``, which were added before, had never been."""
    return _changed(index, docs, -1)


def repeated_keys(index: LineIndex, keys: DataFrame) -> DataFrame:
    """Those of the distinct ``keys(key)`` that stand in enough documents."""
    def probe(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return asked[["key"]].iloc[:0]
        shard = CuckooFilter.from_bytes(held["slots"].iloc[0], held["spare"].iloc[0])
        return asked.loc[shard.has(asked["key"].tolist()), ["key"]]

    maybe = (index.filters.groupBy("shard").cogroup(keys.select(_shard(index), "key").groupBy("shard"))
             .applyInPandas(probe, "key binary"))
    return index.counts.filter(F.col("docs") >= index.min_docs).join(maybe, "key").select("key")


def drop_repeated_lines(index: LineIndex, docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` (before) and ``n_dropped``.

    The other lines stay as they were, joined by line feeds.  A null or empty
    text is one empty line and comes back empty.  Rows with a null or repeated
    id are cleaned by their own text.  Other columns stay, save any named
    ``n_lines`` or ``n_dropped``, which are replaced.
    """
    found = _occurrences(docs, index.min_chars)
    repeated = materialize(repeated_keys(index, found.select("key").distinct()), "repeated-lines")
    dropped = (found.join(repeated, "key").groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
               .agg(F.collect_set("key").alias("_dropped")))
    min_chars = index.min_chars

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts.cast(pa.large_binary()), keys):
            lines, gone = list(_keys(text.as_py(), min_chars)), set(gone.as_py() or ())
            kept = [line for line, key in lines if key not in gone]
            rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        kept, lines, gone = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()),
                                           pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version"))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    out = docs.join(dropped, same, "left").select(*others, cleaned("text", "_dropped").alias("_new"))
    return out.select(*others, "_new.text", "_new.n_lines", "_new.n_dropped")


def shards_for(docs: DataFrame, lines_per_doc: int = 20) -> int:
    """A number of shards for an index of ``docs``, by their number."""
    return max(16, docs.count() * lines_per_doc // KEYS_PER_SHARD)
