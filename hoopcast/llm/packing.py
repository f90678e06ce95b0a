"""Packing documents into training sequences without padding.

A document's token ids, closed by a separator id, are cut into full sequences
and the binary parts of the rest: 2,500 ids with sequences of 1,024 give
1024 + 1024 + 256 + 128 + 64 + 4. Every piece is a sequence of its own, so no
sequence crosses documents, and sequences of equal length share a bucket that
a training job reads with one batch shape. Documents are cut where they are
read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.tokens import read_tokenizer, text_encoder

MAX_TOKENS = 1024
SEPARATOR_ID = 0
TEXTS_AT_ONCE = 1024
PIECES = ("doc_id long, start long, length long, doc_tokens long, bucket int, ids binary")


def piece_lengths(n_tokens: int, max_tokens: int = MAX_TOKENS) -> list[int]:
    """Full sequences first, then the set bits of the rest in falling order."""
    full, rest = divmod(n_tokens, max_tokens)
    bits = [1 << b for b in reversed(range(max_tokens.bit_length())) if rest >> b & 1]
    return [max_tokens] * full + bits


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None,
                   max_tokens: int = MAX_TOKENS, separator_id: int = SEPARATOR_ID) -> DataFrame:
    """One row per piece of every document in ``docs`` (``doc_id``, ``text``).

    ``start`` and ``length`` place the piece in its document's ``doc_tokens``
    ids, which include the separator; ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers; ``bucket`` is the binary logarithm
    of the length. ``sequence_id`` is unique within a result, and each sequence
    starts at ``offset`` 0 with its only piece.

    NULL and empty texts are one piece with the separator alone. Rows with the
    same ``doc_id`` are packed separately. Other columns are not read.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    definition = read_tokenizer(tokenizer_file)
    end = np.asarray([separator_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows: list[tuple] = []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for length in piece_lengths(total, max_tokens):
                        rows.append((doc_id, start, length, total, length.bit_length() - 1,
                                     ids[4 * start:4 * (start + length)]))
                        start += length
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, _ARROW_TYPES)], names=_NAMES)

    pieces = docs.select("doc_id", "text").mapInArrow(cut, PIECES)
    return (pieces.withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


_NAMES = ["doc_id", "start", "length", "doc_tokens", "bucket", "ids"]
_ARROW_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store packed pieces with one folder per sequence length."""
    pieces.write.partitionBy("bucket").parquet(path)
