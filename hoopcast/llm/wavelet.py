"""Token ids of a corpus in wavelet matrices, one per shard of documents.

A wavelet matrix keeps a sequence of numbers as one bit-plane per binary digit,
from the highest: each plane holds that digit of every number, and the numbers
with a 0 go before those with a 1 in the next plane. With the count of ones
before every 512th bit it answers, without decoding the sequence, which token
stands at a place, how often a token occurs before a place, and where its n-th
occurrence is. Ids below 65,536 take two bytes and an eighth of a byte.

The index is a Parquet table with one row per shard, in ascending ``doc_id``
order, so any engine that reads Parquet can load a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.llm.tokens import read_tokenizer, text_encoder

END_ID = 2
SHARD_TOKENS = 4_000_000
ID_BITS = 16
BLOCK = 512
TEXTS_AT_ONCE = 1024
INDEX = ("part int, shard int, n_tokens long, id_bits int, doc_ids array<long>, "
         "doc_ends array<long>, planes binary, ranks binary")


class WaveletMatrix:
    """Bit-planes of a sequence of token ids, with counts of ones per block."""

    def __init__(self, length: int, planes: np.ndarray, ranks: np.ndarray) -> None:
        self.length = length
        self.planes = planes  # (id_bits, bytes): packed bits, first bit highest
        self.ranks = ranks    # (id_bits, blocks + 1): ones before each block
        self.zeros = length - ranks[:, -1].astype(np.int64)

    @classmethod
    def build(cls, ids: np.ndarray, id_bits: int = ID_BITS) -> WaveletMatrix:
        """The matrix of ``ids``, which must be below ``2 ** id_bits``."""
        n = len(ids)
        if n and int(ids.max()) >> id_bits:
            raise ValueError(f"token ids need more than {id_bits} bits")
        blocks = -(-n // BLOCK)
        planes = np.zeros((id_bits, blocks * BLOCK // 8), np.uint8)
        ranks = np.zeros((id_bits, blocks + 1), np.uint32)
        for level in range(id_bits):
            ones = (ids >> (id_bits - 1 - level) & 1).astype(bool)
            planes[level, :-(-n // 8)] = np.packbits(ones)
            per_block = np.bitwise_count(planes[level]).reshape(blocks, BLOCK // 8)
            per_block = per_block.sum(axis=1, dtype=np.uint32)
            np.cumsum(per_block, out=ranks[level, 1:])
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(n, planes, ranks)

    @classmethod
    def load(cls, length: int, id_bits: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        """The matrix from the bytes that ``planes`` and ``ranks`` were stored as."""
        return cls(length, np.frombuffer(planes, np.uint8).reshape(id_bits, -1),
                   np.frombuffer(ranks, "<u4").reshape(id_bits, -1))

    def _ones_before(self, level: int, place: int) -> int:
        block, rest = divmod(place, BLOCK)
        first = block * BLOCK // 8
        bits = np.unpackbits(self.planes[level, first:first + BLOCK // 8], count=rest) if rest else ()
        return int(self.ranks[level, block]) + int(np.sum(bits))

    def _digits(self, token: int) -> list[int]:
        return [token >> b & 1 for b in reversed(range(len(self.planes)))]

    def access(self, place: int) -> int:
        """The token id at ``place``."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        token = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, place // 8]) >> (7 - place % 8) & 1
            ones = self._ones_before(level, place)
            place = int(self.zeros[level]) + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand below the last plane."""
        start = 0
        for level, bit in enumerate(self._digits(token)):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            shift = int(self.zeros[level])
            start, end = (shift + a, shift + b) if bit else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end``, by default in the whole sequence."""
        if token < 0 or token >> len(self.planes):
            return 0
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def find(self, token: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of ``token``, from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        place = self._range(token, self.length)[0] + nth
        for level, bit in reversed(list(enumerate(self._digits(token)))):
            wanted = place - int(self.zeros[level]) if bit else place
            place = self._nth_bit(level, bit, wanted)
        return place

    def _nth_bit(self, level: int, bit: int, nth: int) -> int:
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, nth, side="right")) - 1
        first = block * BLOCK // 8
        bits = np.unpackbits(self.planes[level, first:first + BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - before[block]])

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane upwards."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            zeros, above = int(self.zeros[level]), np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids


def write_index(docs: DataFrame, path: str, tokenizer_file: str | None = None,
                end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS,
                id_bits: int = ID_BITS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and store their wavelet matrices.

    Each document's ids are followed by ``end_id``; NULL and empty texts have
    that id alone. A shard ends with the document that brings it to
    ``shard_tokens``, so a task holds one shard and one batch of texts. Rows
    with the same ``doc_id`` are stored one after the other, by text. Other
    columns are not read.
    """
    definition = read_tokenizer(tokenizer_file)
    end = np.asarray([end_id], "<u4").tobytes()
    small = np.uint16 if id_bits <= 16 else np.uint32

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        part = TaskContext.get().partitionId()
        doc_ids: list[int] = []
        held: list[np.ndarray] = []
        size = shard = 0

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(held), id_bits)
            ends = np.cumsum([len(x) for x in held]).tolist()
            values = [part, shard, matrix.length, id_bits, doc_ids, ends,
                      matrix.planes.tobytes(), matrix.ranks.astype("<u4").tobytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, _ARROW_TYPES)], names=_NAMES)

        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(first, TEXTS_AT_ONCE)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    held.append(_narrow(np.frombuffer(ids + end, "<u4"), small))
                    size += len(held[-1])
                    if size >= shard_tokens:
                        yield row()
                        doc_ids, held, size, shard = [], [], 0, shard + 1
        if held:
            yield row()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(shards, INDEX).write.parquet(path)


_NAMES = [field.strip().split(" ")[0] for field in INDEX.split(",")]
_ARROW_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()),
                pa.list_(pa.int64()), pa.binary(), pa.binary()]


def _narrow(ids: np.ndarray, kind: type) -> np.ndarray:
    """``ids`` in a smaller type; an id that does not fit is an error."""
    if len(ids) and int(ids.max()) > np.iinfo(kind).max:
        raise ValueError(f"token id {int(ids.max())} does not fit {np.dtype(kind)}")
    return ids.astype(kind)


def read_documents(index: DataFrame) -> DataFrame:
    """The documents of a stored index, decoded shard by shard.

    Returns ``doc_id``, ``part`` and ``shard`` (together the shard),
    ``shard_start`` (ids before it there), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers, with the end id.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(j)[i] for j, name in enumerate(batch.schema.names)}
                matrix = WaveletMatrix.load(row["n_tokens"].as_py(), row["id_bits"].as_py(),
                                            row["planes"].as_buffer(), row["ranks"].as_buffer())
                ids = matrix.decode().astype("<u4")
                ends = row["doc_ends"].values.to_numpy()
                starts = np.r_[0, ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(np.full(len(ends), row["part"].as_py(), np.int32)),
                     pa.array(np.full(len(ends), row["shard"].as_py(), np.int32)), pa.array(starts),
                     pa.array(ends - starts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "part", "shard", "shard_start", "n_tokens", "ids"])

    return index.mapInArrow(decode, "doc_id long, part int, shard int, shard_start long, "
                                    "n_tokens long, ids binary")


def shard_starts(index: DataFrame) -> DataFrame:
    """Ids of all earlier shards before each shard (``part``, ``shard``)."""
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return index.select("part", "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
                        .alias("start_of_shard"))
