"""Tokenize documents into files from which any token can be read directly.

A file is Parquet; each row is a segment of about a million tokens of whole
documents in id order: the documents' ids and token counts, and the tokens as
directly addressable codes (see ``token_codes``).
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecare.llm.token_codes import decode, encode
from tablecare.session import run_dir

END_OF_DOCUMENT = 0
SEGMENT_TOKENS = 1 << 20
BLOCK_BYTES = 1 << 22
CACHED_PIECES = 500_000
LONGEST_CACHED = 64
PIECES_AT_ONCE = 10_000
SCHEMA = ("part int, segment int, first_id long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "levels array<struct<chunks:binary,goes_on:binary,ranks:binary>>")


def _among(values: bytes) -> np.ndarray:
    """A table that says of each byte whether it is one of ``values``."""
    return np.isin(np.arange(256), list(values))


WHITE_SPACE = _among(b"\t\n\v\f\r ")
SENTENCE_MARKS = _among(b".,;:!?")
LETTERS_AND_DIGITS = _among((string.ascii_letters + string.digits).encode())
VISIBLE = _among(bytes(range(33, 127)))
# The last byte but one of every white space character outside ASCII (and of some others).
WIDE_SPACE = _among(b"\xc2\x80\x81\x9a")


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of UTF-8 texts start, and the end of the last.

    A byte-level tokenizer of this family never joins text across these
    places: before white space that follows something else, and between a
    letter or digit and a sentence mark.
    """
    starts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(WHITE_SPACE[data])
    before = data[spaces - 1]
    starts[spaces[VISIBLE[before] | (before > 127) & ~WIDE_SPACE[data[spaces - 2]]]] = True
    marks = np.flatnonzero(SENTENCE_MARKS[data])
    starts[marks[LETTERS_AND_DIGITS[data[marks - 1]]]] = True
    starts[text_offsets] = True
    return np.flatnonzero(starts)


class TextEncoder:
    """Token ids of texts; each distinct piece of many texts is encoded once, and remembered.

    For byte-level tokenizers that split text before white space, between
    words and punctuation, as GPT-2's do; the result equals encoding the text
    at once.  A special token written out in a text becomes that token, as the
    tokenizer has it.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Texts with a special token that a cut could part, or that takes in white space after it, stay whole.
        self.uncut = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.rstrip or self._is_cut(t.content)]
        # Held as arrays: as Python objects they would take several times the memory.
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    @staticmethod
    def _is_cut(text: str) -> bool:
        data = np.frombuffer(text.encode(), np.uint8)
        return len(_piece_offsets(data, np.array([0, len(data)]))) > 2

    def _new_ids(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of pieces that are not remembered."""
        ids, ends = array("I"), [0]
        for start in range(0, len(pieces), PIECES_AT_ONCE):
            for encoding in self.tokenizer.encode_batch_fast(pieces[start:start + PIECES_AT_ONCE].to_pylist(), add_special_tokens=False):
                ids.extend(encoding.ids)
                ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.uint32)))

    def _piece_ids(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of distinct pieces."""
        places = pc.index_in(pieces, self.known).fill_null(-1).to_numpy().copy()
        new = places < 0
        unused = np.ones(len(self.known), bool)
        unused[places[~new]] = False
        places[new] = len(self.known) + np.arange(new.sum())
        found = pa.concat_arrays([self.known_ids, self._new_ids(pieces.filter(pa.array(new)))]).take(pa.array(places))
        # The pieces in use come first, so those unused for longest are the first to go.
        short = pc.less_equal(pc.binary_length(pieces), LONGEST_CACHED)
        unused = pa.array(unused)
        self.known, self.known_ids = (
            pa.concat_arrays([now.filter(short)[:CACHED_PIECES], before.filter(unused)])[:CACHED_PIECES]
            for now, before in ((pieces, self.known), (found, self.known_ids)))
        return found

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = texts.fill_null("").cast(pa.string())
        offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        starts = _piece_offsets(data, offsets)
        whole = np.zeros(len(texts) + 1, bool)
        for special in self.uncut:
            whole[:-1] |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        if whole.any():
            starts = starts[~whole[np.searchsorted(offsets, starts, "right") - 1] | np.isin(starts, offsets)]
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        ids = self._piece_ids(pieces.dictionary).take(pieces.indices)
        values, places = ids.values.to_numpy(), ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return [values[a:b] for a, b in pairwise(places)]

    def ids(self, text: str) -> np.ndarray:
        return self.encode(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(tokenizer_file)


def encoded(encoder: TextEncoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text, encoded in blocks of about ``BLOCK_BYTES``."""
    blocks = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
    ends = [*(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
    for start, end in zip([0, *ends], ends):
        yield from encoder.encode(texts[start:end])
        pa.default_memory_pool().release_unused()  # else a worker keeps what its largest block took


def _segment(part: int, number: int, ids: list[int | None], tokens: list[np.ndarray]) -> pa.RecordBatch:
    values = np.concatenate(tokens)
    row = {"part": part, "segment": number, "first_id": ids[0], "n_tokens": len(values), "doc_ids": ids,
           "doc_tokens": [len(t) for t in tokens], "levels": encode(values)}
    level = pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())])
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(level)]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the tokens of every text of ``docs(doc_id, text)``, each followed by id 0, in ascending ``doc_id`` order.

    ``tokenizer_file`` must be readable on every executor.  A null text counts
    as empty and has the end id alone.  Rows without an id come first; rows
    that share one follow each other by text.  An empty table gives files
    without segments.
    """
    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encoded(encoder, batch.column(1))):
                ids.append(doc_id)
                tokens.append(np.append(found, np.uint32(END_OF_DOCUMENT)))
                held += len(tokens[-1])
                if held >= SEGMENT_TOKENS:
                    yield _segment(part, number, ids, tokens)
                    ids, tokens, held, number = [], [], 0, number + 1
        if ids:
            yield _segment(part, number, ids, tokens)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(tokenized, SCHEMA).write.parquet(path)


def read_token_summary(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files.

    ``start`` counts the tokens of all documents before it.  The checksum is
    over the document's tokens as little-endian unsigned 32-bit integers, read
    from their own place in the segment.
    """
    files = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                sums = [zlib.crc32(decode(row["levels"], a, b).astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(row["doc_tokens"], pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "segment", "doc_id", "place", "n_tokens", "ids_crc32"])

    docs = files.mapInArrow(documents, "part int, segment int, doc_id long, place long, n_tokens long, ids_crc32 long")
    # One row per segment of a million tokens.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", "segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    return docs.join(offsets, ["part", "segment"]).select("doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` to new token files in the shared folder and describe each document as read back from them."""
    path = run_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_file)
    return read_token_summary(docs.sparkSession, path)
