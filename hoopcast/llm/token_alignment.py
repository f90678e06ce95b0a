"""Alignment of two tokenizers: which token ids stand for the same passage.

A byte-level BPE (``tokenizers``) and a sentencepiece model cut the same text at
different places. Where tokens of both end together, the text falls into
groups, and the two tokens that end there are linked. Links counted over a
corpus show which id of one vocabulary corresponds to an id of the other.

Each library reports the span of every token; where spans are clear, they give
the cuts. Tokens inside a character that takes several bytes have overlapping
or empty spans, and are placed by the bytes they stand for.

Neither tokenizer has tokens that run from a word over the white space after
it, so texts are aligned in units of white space and the word after it, and
each worker aligns a unit once for all texts while it remembers it.

Of two tokens that end together the shorter one is the end of the longer one, so
there are never more pairs of linked ids than bytes in both vocabularies. This
bounds the counts that are sent to every task, whatever the corpus holds.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.tokens import read_tokenizer

PIECE_FILE = "piece_bpe_32k.model"
TEXTS_AT_ONCE = 512
UNITS_AT_ONCE = 2_000
MEMO_BYTES = 112_000_000
BYTES_PER_UNIT = 250  # of a remembered unit, besides its texts and links
LINKS_AT_ONCE = 1_000_000
# A text has more than twice its size in links. Spark and Python both hold a batch of rows, once for each
# core, beside the units that workers remember.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_LIMIT = "8m"
# Marks that end a word. They are aligned apart from a word that ends in a letter.
MARKS = "!#$%&()*+,-./:;<=>?@[]^_`{|}~\"'"
UNIT = re.compile(r"(?<=\S)(?=[ \n])")
_SPACES_MEET = re.compile(r"[ \n](?=\s)")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


class TokenizerPair(NamedTuple):
    """Definitions of both tokenizers, sent to the workers with their tasks."""

    byte_level: str
    pieces: bytes


def read_pair(byte_level_file: str | None = None, piece_file: str | None = None) -> TokenizerPair:
    """Both tokenizers' files, by default from ``$TOKENIZER_DIR``."""
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return TokenizerPair(read_tokenizer(byte_level_file), file.read())


# ------------------------------------------------------------------- spans
def byte_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, from spans in bytes and the tokens' ``sizes``.

    A span that is empty or reaches into the next one lies within a
    character. Such tokens follow the last clear end by their sizes.
    """
    clear = ends > starts
    clear[:-1] &= ends[:-1] <= starts[1:]
    reached = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(clear, np.arange(len(ends)), -1))
    return np.where(clear, ends, reached + np.where(last < 0, 0, ends[last] - reached[last]))


class Tokens(NamedTuple):
    """Ids of a passage, the byte at which each ends, and the bytes all stand for."""

    ids: np.ndarray
    ends: np.ndarray
    text: bytes


def _flat(rows: list[tuple[int, ...]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(rows), np.int64)


class PairEncoder:
    """Both tokenizers with the bytes of their entries."""

    def __init__(self, pair: TokenizerPair) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, pre_tokenizers
        self.byte_level = Tokenizer.from_str(pair.byte_level)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=pair.pieces)
        # The byte-level alphabet shows most bytes as their own character and
        # the others, in order, as the characters from 256 on.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        own = {c: ord(c) for c in alphabet if ord(c) < 256}
        others = sorted(set(range(256)) - set(own.values()))
        value = own | dict(zip((c for c in alphabet if c not in own), others))
        entries = {i: name for name, i in self.byte_level.get_vocab().items()}
        self.a_bytes = [bytes(value[c] for c in name) if all(c in value for c in name) else name.encode()
                        for name in (entries.get(i, "") for i in range(max(entries) + 1))]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in each]) for each in (self.a_bytes, self.b_bytes))
        names = [x.decode("utf-8", "replace") for i, x in enumerate(self.b_bytes)
                 if not (self.pieces.is_control(i) or self.pieces.is_unknown(i))]
        self.has_units = ("ByteLevel" in str(self.byte_level.pre_tokenizer)
                          and not any(map(re.compile(r"\S[ \n]").search, names)))
        self.has_marks = self.has_units and not any(
            letter.isalpha() and mark in MARKS for name in names for letter, mark in zip(name, name[1:]))

    def _piece_bytes(self, i: int) -> bytes:
        name = self.pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()

    def encode_a(self, text: str) -> Tokens:
        coded = self.byte_level.encode(text, add_special_tokens=False)
        ids, spans = np.array(coded.ids, np.int64), _flat(coded.offsets).reshape(-1, 2)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        place = np.r_[0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))]
        return Tokens(ids, byte_ends(place[spans[:, 0]], place[spans[:, 1]], self.a_sizes[ids]),
                      b"".join([self.a_bytes[i] for i in coded.ids]))

    def encode_b(self, text: str) -> Tokens:
        """Tokens of ``text``, which begins with the space that the model adds itself."""
        coded = [(p.id, p.begin, p.end) for p in self.pieces.encode(text[1:], return_type="proto").pieces]
        ids, begin, end = _flat(coded).reshape(-1, 3).T
        return Tokens(ids, byte_ends(begin + 1, end + 1, self.b_sizes[ids]),
                      b"".join([self.b_bytes[i] for i, _, _ in coded]))


# ------------------------------------------------------------------- units
class UnitAligner:
    """Alignments of units of text, remembered until they take ``memo_bytes``.

    A unit has a number. At its place ``sizes`` has whether the tokenizers fail
    to give it back, and its number of A tokens, B tokens and groups; ``groups``
    has A ids, "|" and B ids, with ";" between groups; ``links`` has the ids
    linked in each group, as bytes of A id << 32 | B id.
    """

    def __init__(self, encoder: PairEncoder, memo_bytes: int = MEMO_BYTES) -> None:
        self.encoder, self.memo_bytes = encoder, memo_bytes
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.latest: set[str] = set()
        self.used = 0
        self.sizes = np.zeros((1_024, 4), np.int64)
        self.groups: list[str] = []
        self.links: list[bytes] = []

    def make_room(self) -> None:
        """Once the memory is used up, forget all units but those of the latest texts."""
        if self.used > self.memo_bytes:
            units = list(self.latest)
            at = [self.number[u] for u in units]
            kept = self.sizes[at], [self.groups[i] for i in at], [self.links[i] for i in at]
            self._clear()
            if len(units) * BYTES_PER_UNIT < self.memo_bytes / 2:
                self._keep(units, *kept)

    def _keep(self, units: list[str], sizes: np.ndarray, groups: list[str], links: list[bytes]) -> None:
        first = len(self.groups)
        self.number.update(zip(units, range(first, first + len(units))))
        self.groups += groups
        self.links += links
        while len(self.groups) > len(self.sizes):
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        self.sizes[first:len(self.groups)] = sizes
        self.used += BYTES_PER_UNIT * len(units) + sum(map(len, chain(units, groups, links)))

    def units(self, text: str) -> list[str]:
        """``text`` with a space before it, in units; a single space that begins one is left out."""
        if not self.encoder.has_units:
            return [text]
        if not (text[:1].isspace() or text[-1:].isspace() or _SPACES_MEET.search(text)):
            return text.replace("\n", " \n").split(" ")
        return [u[1:] if u[0] == " " and u[1:] and not u[1].isspace() else u for u in UNIT.split(" " + text)]

    def passage(self, unit: str) -> str:
        """The text that a unit stands for."""
        return unit if self.encoder.has_units and unit[:1].isspace() else " " + unit

    def learn(self, units: set[str]) -> None:
        """Align units not met before, words apart from the marks that end them."""
        new = units.difference(self.number)
        parts = {}
        if self.encoder.has_marks:
            parts = {u: (core, "x" + u[len(core):]) for u in new
                     if (core := u.rstrip(MARKS)) != u and core != "x" and core[-1:].isalpha()}
            new = new.difference(parts).union(chain.from_iterable(parts.values()), ["x"] * bool(parts))
            new.difference_update(self.number)
        joined = [u for u in new if self.encoder.has_units and not u[-1:].isspace()]
        for start in range(0, len(joined), UNITS_AT_ONCE):
            self._align(joined[start:start + UNITS_AT_ONCE])
        for unit in new.difference(joined):
            self._align([unit])
        if parts:
            self._join(list(parts), parts.values())

    def _join(self, units: list[str], parts: Iterable[tuple[str, str]]) -> None:
        """Units from words and their marks, which were aligned behind the letter x."""
        x = self.number["x"]
        words, marks = ([self.number[p] for p in each] for each in zip(*parts))
        sizes = self.sizes[words] + self.sizes[marks] - self.sizes[x]
        skip, skipped = len(self.groups[x]), len(self.links[x])
        self._keep(units, np.column_stack([sizes[:, 0] > 0, sizes[:, 1:]]),
                   [self.groups[i] + self.groups[j][skip:] for i, j in zip(words, marks)],
                   [self.links[i] + self.links[j][skipped:] for i, j in zip(words, marks)])

    def _align(self, units: list[str]) -> None:
        """Align ``units`` as one text; if it is not given back, each half by itself."""
        passages = [self.passage(u) for u in units]
        # Units follow a word in most texts, so one stands before them and is left out again.
        lead = " x" if self.encoder.has_units else ""
        text = lead + "".join(passages)
        data = text.encode("utf-8", "surrogatepass")
        a, b = self.encoder.encode_a(text), self.encoder.encode_b(text)
        if a.text != data or b.text != data:
            if len(units) == 1:
                self._keep(units, np.array([[1, 0, 0, 0]]), [""], [b""])
                return
            half = len(units) // 2
            self._align(units[:half])
            self._align(units[half:])
            return
        cuts, last_a, last_b = np.intersect1d(a.ends, b.ends, assume_unique=True, return_indices=True)
        ends = np.cumsum([len(lead), *(len(p.encode("utf-8", "surrogatepass")) for p in passages)])
        group, token_a, token_b = (np.searchsorted(x, ends, "right") for x in (cuts, a.ends, b.ends))
        names, linked = _group_names(a.ids, b.ids, last_a, last_b), (a.ids[last_a] << 32 | b.ids[last_b]).tobytes()
        spans = list(zip(group.tolist(), group[1:].tolist()))
        self._keep(units, np.column_stack([np.zeros(len(units)), *map(np.diff, (token_a, token_b, group))]),
                   [";".join(names[i:j]) for i, j in spans], [linked[8 * i:8 * j] for i, j in spans])

    def describe(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[bytes]]:
        """Token and group counts, groups and links of each text."""
        self.make_room()
        split = [self.units(t) if t else [] for t in texts]
        self.latest = set().union(*split)
        self.learn(self.latest)
        found = [list(map(self.number.__getitem__, units)) for units in split]
        if self.sizes[:, 0].any():
            found = [[] if self.sizes[own, 0].any() else own for own in found]
        ends = np.cumsum([0, *map(len, found)])
        each = self.sizes[np.fromiter(chain.from_iterable(found), np.int64), 1:]
        sums = np.diff(np.vstack([np.zeros((1, 3), np.int64), np.cumsum(each, axis=0)])[ends], axis=0)
        return (sums, [";".join(map(self.groups.__getitem__, own)) for own in found],
                [b"".join(map(self.links.__getitem__, own)) for own in found])


def _group_names(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
    """Each group's ids as text; a group ends with the tokens at ``last_a`` and ``last_b``."""
    names_a, names_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
    found, i, k = [], 0, 0
    for j, m in zip((last_a + 1).tolist(), (last_b + 1).tolist()):
        found.append(f"{names_a[i]}|{names_b[k]}" if j == i + 1 and m == k + 1 else
                     f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}")
        i, k = j, m
    return found


# --------------------------------------------------------------- operators
def _bound_batches(df: DataFrame) -> None:
    """Hand rows to Python in batches of a few MB, unless the session has a limit of its own.

    It holds for the session, because Spark reads it when a result is computed.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, BATCH_LIMIT)


def align(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Both tokenizers' groups in the whole text of each row (``doc_id``, ``text``).

    Returns ``doc_id``, the number of A tokens (``n_a``), B tokens (``n_b``) and
    groups, ``groups`` ("a1,a2|b1;a3|b2,b3" with the ids of each group), and
    ``links``: for each group the two ids that end it, as little-endian 64-bit
    numbers A id << 32 | B id.

    The texts are read with a space before them, which the B model adds itself.
    NULL and empty texts and those that a tokenizer does not give back byte by
    byte have no tokens: all numbers are 0 and the other columns empty. Special
    tokens written in a text are plain text. Repeated rows are aligned
    separately; other columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = UnitAligner(PairEncoder(pair))
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                # Nothing made here refers back to itself, so looking for such cycles is wasted time.
                gc.disable()
                try:
                    sizes, groups, links = aligner.describe(part.column(1).to_pylist())
                finally:
                    gc.enable()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(np.ascontiguousarray(c)) for c in sizes.T),
                     pa.array(groups, pa.string()), pa.array(links, pa.binary())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    _bound_batches(docs)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, ALIGNED)


def _links_of(column: pa.Array) -> tuple[list[int], np.ndarray]:
    """Where each row's links end, from 0 on, and the links of all rows, without copying them."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 8 \
        if len(column) else np.zeros(1, np.int32)
    data = column.buffers()[2]
    links = np.frombuffer(data, np.int64, data.size // 8) if data else np.zeros(0, np.int64)
    return (ends - ends[0]).tolist(), links[ends[0]:ends[-1]]


def linked_ids(aligned: DataFrame) -> DataFrame:
    """``a_id``, ``b_id`` and ``n_links``: how many links of all rows hold each pair of ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, links = _links_of(batch.column(0))
            for start in range(0, len(links), LINKS_AT_ONCE):
                pairs, n = np.unique(links[start:start + LINKS_AT_ONCE], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)],
                                                 names=["a_id", "b_id", "n_links"])

    _bound_batches(aligned)
    return (aligned.select("links").mapInArrow(count, "a_id long, b_id long, n_links long")
            .groupBy("a_id", "b_id").agg(F.sum("n_links").alias("n_links")))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with measures of how usual its links are, in place of ``links``.

    Added are ``n_links``; ``n_best``, the links whose pair of ids is the most
    frequent one of its B id in all rows, ties included; and ``count_sum``, the
    links' frequencies added up. ``aligned`` is read twice and should be stored.
    """
    # At most as many pairs as both vocabularies have bytes.
    table = linked_ids(aligned).toPandas()
    codes = (table["a_id"].to_numpy(np.int64) << 32) | table["b_id"].to_numpy(np.int64)
    most = table.groupby("b_id")["n_links"].transform("max") == table["n_links"]
    order = np.argsort(codes)
    pairs, counts, best = codes[order], table["n_links"].to_numpy(np.int64)[order], most.to_numpy(bool)[order]
    others = [c for c in aligned.columns if c != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            ends, links = _links_of(batch.column(len(others)))
            for start, end in zip(ends, ends[1:]):
                at = np.searchsorted(pairs, links[start:end])
                sums.append((len(at), int(best[at].sum()), int(counts[at].sum())))
            added = np.array(sums, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(np.ascontiguousarray(c)) for c in added.T)],
                names=[*others, "n_links", "n_best", "count_sum"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*others).schema)
    return aligned.select(*others, "links").mapInArrow(rate, f"{kept}, n_links long, n_best long, count_sum long")
