"""Toxic texts by a support vector machine over a string kernel.

Words are compared by the subsequences of three characters that they share,
each weighted down by the characters it skips, so that "idioot", "idxiot" and
unseen endings of a known insult stay close to it. Spans are limited to five
characters, which makes the kernel a sparse dot product. A word with marks or
digits between its letters ("i.d.i.o.t", "l0ser") is also compared without
them, and letters that stand alone in a row ("i d i o t") are read as one word.

Landmarks are the words that occur in the most different contexts in toxic
training texts compared with clean ones; a copied toxic text shows a word in
one context only. A sentence is described by its nearest word to each
landmark, whitened by the landmarks' own kernel matrix (Nyström), and a text
by its sentence with the highest decision value. Labels are of whole texts, so
training takes from a toxic text the sentence nearest to a landmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.word_memo import WordMemo

TRAINING_ROWS = 10_000
LANDMARKS = 160
DECAY = 0.8
SPAN = 5
SHARPNESS = 4
NEAR = 0.4
MEMO_BYTES = 32_000_000
LONGEST = 40
CODES = 1 << 18
EDGE = "#*$%&|<>.,;:!?\"'()[]{}=-_~`"
SENTENCE = re.compile(r"[.!?\n]+(?=\s|$)|\n")
# Four or more characters that stand alone, as in "i d i o t".
SPACED = re.compile(r"(?<!\S)[^\w\s]*\w(?:[^\w\s]*\s+[^\w\s]*\w){3,}(?!\w)")
SPREAD = re.compile(r"[^\W_](?:[\W_]+[^\W_])+")
ALIKE = str.maketrans("013457@$!", "oieastasi")
_GAPS = [(a, b, DECAY ** (b - 2)) for a, b in combinations(range(1, SPAN), 2)]


# ------------------------------------------------------------------ kernel
def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each behind a start mark and ``SPAN`` zeros, and its start.

    No subsequence reaches over the zeros, so it ends in the word it begins in.
    """
    joined = "".join(["^" + w + "\0" * SPAN for w in words])
    starts = np.cumsum([0] + [len(w) + SPAN + 1 for w in words[:-1]])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64), starts


def _coded(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(code, whether it is one, weight) of the subsequences that begin at each letter."""
    n = len(letters) - SPAN
    first = letters[:n] * 7_919
    for a, b, weight in _GAPS:
        third = letters[b:b + n]
        code = (first + letters[a:a + n] * 104_729 + third * 1_299_709) & (CODES - 1)
        yield code, (third > 0) & (first > 0), weight


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word position, subsequence code, weight) of all words' subsequences."""
    letters, starts = _letters(words)
    owner = np.repeat(np.arange(len(words)), np.diff(np.append(starts, len(letters))))
    found = [(owner[:len(real)][real], code[real], np.full(real.sum(), weight, np.float32))
             for code, real, weight in _coded(letters)]
    return tuple(np.concatenate(x) for x in zip(*found))


class Landmarks:
    """Kernel values between words and a fixed set of landmark words."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        owner, code, weight = _subsequences(words)
        used, place = np.unique(code, return_inverse=True)
        self.column = np.full(CODES, -1, np.int32)
        self.column[used] = np.arange(len(used))
        table = np.zeros((len(used), len(words)), np.float32)
        np.add.at(table, (place, owner), weight)
        self.table = table / np.maximum(np.sqrt((table ** 2).sum(axis=0)), 1e-9)
        self.most = np.zeros(CODES, np.float32)
        self.most[used] = self.table.max(axis=1, initial=0)
        inside = np.arange(LONGEST + 2)[:, None] - np.array([b for _, b, _ in _GAPS])
        self.least_norm = np.sqrt(np.maximum(inside, 0) @ np.array([w ** 2 for *_, w in _GAPS]))

    def _possible(self, words: list[str]) -> list[int]:
        """Positions of the words whose kernel value can reach ``NEAR``.

        Each subsequence counts as if it met the landmark that values it most.
        """
        letters, starts = _letters(words)
        total = np.zeros(len(letters), np.float32)
        for code, real, weight in _coded(letters):
            total[:len(code)] += np.float32(weight) * self.most[code] * real
        bound = np.add.reduceat(total, starts)
        lengths = np.diff(np.append(starts, len(letters))) - SPAN
        return np.flatnonzero(bound >= NEAR * self.least_norm[lengths]).tolist()

    def compare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of ``words`` near a landmark, and their kernel values."""
        none = np.zeros(0, np.int64), np.zeros((0, len(self.words)), np.float32)
        if not words or not self.words:
            return none
        possible = self._possible(words)
        if not possible:
            return none
        near, kernel = self._kernel([words[i] for i in possible])
        return np.array(possible)[near], kernel

    def _kernel(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        owner, code, weight = _subsequences(words)
        key, place = np.unique(owner * CODES + code, return_inverse=True)
        value = np.bincount(place, weight).astype(np.float32)
        owner, column = key // CODES, self.column[key % CODES]
        norm = np.sqrt(np.bincount(owner, value ** 2, len(words)))
        known = column >= 0
        owner, column, value = owner[known], column[known], value[known]
        kernel = np.zeros((len(words), len(self.words)), np.float32)
        met, starts = np.unique(owner, return_index=True)
        for begin in range(0, len(met), 2048):
            a = starts[begin]
            b = starts[begin + 2048] if begin + 2048 < len(met) else len(owner)
            part = self.table[column[a:b]] * value[a:b, None]
            kernel[met[begin:begin + 2048]] = np.add.reduceat(part, starts[begin:begin + 2048] - a)
        kernel /= np.maximum(norm, 1e-9)[:, None]
        close = np.flatnonzero(kernel.max(axis=1) >= NEAR)
        return close, kernel[close] ** SHARPNESS


def _joined(spaced: re.Match) -> str:
    """Characters that stand alone as one word, with a dot between them."""
    return ".".join(re.findall(r"\w", spaced[0]))


def _pieces(word: str) -> Iterator[str]:
    return (word[a:a + LONGEST] for a in range(0, max(1, len(word)), LONGEST))


def spellings(word: str, sizes: list[int]) -> Iterator[str]:
    """The word as written and, if marks or digits part its letters, its letters alone.

    Characters that resemble a letter are read as that letter too. If every
    letter stands alone, nothing shows where a word ends, so each run of as
    many letters as one of ``sizes`` is a spelling.
    """
    yield from _pieces(word)
    core = word.strip(EDGE)
    if core.isalpha() or not any(map(str.isalpha, core)):
        return
    spread = SPREAD.fullmatch(core)
    for text in {core, core.translate(ALIKE)}:
        letters = "".join(filter(str.isalpha, text))
        yield from _pieces(letters)
        if spread:
            yield from (letters[a:a + n] for n in sizes for a in range(len(letters) - n + 1))


class SentenceReader:
    """Finds the sentences of a text that come near a landmark, with their values."""

    def __init__(self, landmarks: Landmarks) -> None:
        self.landmarks = landmarks
        self.sizes = sorted({len(w) for w in landmarks.words})
        # Landmark values of words near a landmark, None for far ones.
        self.known = WordMemo(MEMO_BYTES)
        self.latest: set[str] = set()

    def learn(self, words: set[str]) -> None:
        """Compare words not met before with the landmarks."""
        self.known.make_room(self.latest)
        self.latest = words
        new = list(words.difference(self.known))
        found: dict[str, np.ndarray | None] = dict.fromkeys(new)
        written = ((w, s) for w in new for s in spellings(w, self.sizes))
        while pieces := list(islice(written, 20_000)):
            places, kernel = self.landmarks.compare([s for _, s in pieces])
            for place, values in zip(places, kernel):
                word = pieces[place][0]
                found[word] = values if found[word] is None else np.maximum(values, found[word])
        self.known.remember(found)

    def sentences(self, texts: list[str]) -> list[np.ndarray]:
        """Per text, one row of landmark values for each sentence near a landmark."""
        lowered = [SPACED.sub(_joined, t.lower()) for t in texts]
        words = [set(t.split()) for t in lowered]
        self.learn(set().union(*words) if words else set())
        out = []
        for text, own in zip(lowered, words):
            rows = []
            near = {w: values for w in own if (values := self.known[w]) is not None}
            if near:
                for sentence in SENTENCE.split(text):
                    met = [near[w] for w in set(sentence.split()) if w in near]
                    if met:
                        rows.append(np.max(met, axis=0))
            out.append(np.array(rows, np.float32).reshape(len(rows), len(self.landmarks.words)))
        return out


# ------------------------------------------------------------------- model
class ToxicityModel:
    """Landmarks, their whitening, and a linear support vector machine."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        landmarks = Landmarks(words)
        own = (landmarks.table.T @ landmarks.table).astype(np.float64) ** SHARPNESS
        values, vectors = np.linalg.eigh(own + 1e-3 * np.eye(len(words)))
        self.whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        self.weights = np.zeros(len(words))
        self.bias = -1.0
        self.slope, self.shift = 2.0, 0.0

    def decide(self, rows: np.ndarray) -> np.ndarray:
        """Decision values of sentences; a sentence far from all landmarks has the bias."""
        return rows @ (self.whiten @ self.weights) + self.bias

    def fit(self, rows: np.ndarray, toxic: np.ndarray, strength: float = 1e-3) -> None:
        """Squared hinge loss, both classes weighing the same, by Newton steps."""
        sign = np.where(toxic > 0, 1.0, -1.0)
        share = np.where(toxic > 0, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
        x = np.column_stack([rows @ self.whiten, np.ones(len(rows))])
        keep = strength * np.eye(x.shape[1])
        keep[-1, -1] = 1e-9
        solution = np.zeros(x.shape[1])
        for _ in range(30):
            inside = sign * (x @ solution) < 1
            weighed = x[inside] * share[inside, None]
            new = np.linalg.solve(weighed.T @ x[inside] + keep, weighed.T @ sign[inside])
            if np.allclose(new, solution, atol=1e-8):
                break
            solution = (solution + new) / 2
        self.weights, self.bias = solution[:-1], float(solution[-1])
        self._calibrate(self.decide(rows), toxic)

    def _calibrate(self, values: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic curve from decision values to chances, by gradient steps."""
        for _ in range(500):
            chance = self._chance(values)
            self.slope = max(0.1, self.slope - 2 * np.mean((chance - toxic) * values))
            self.shift -= 2 * np.mean(chance - toxic)

    def _chance(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * values + self.shift, -30, 30)))

    def score(self, sentences: np.ndarray) -> float:
        """Chance that a text with these sentences near a landmark is toxic."""
        best = max(self.bias, self.decide(sentences).max(initial=self.bias))
        return float(self._chance(np.array(best)))


# --------------------------------------------------------------- operators
def _strip(word: Column) -> Column:
    return F.btrim(word, F.lit(EDGE))


def choose_landmarks(texts: DataFrame, count: int = LANDMARKS) -> list[str]:
    """Words of ``texts`` (``text``, ``toxic``) that mark toxic texts best.

    Counted are the different words that stand before a word, in toxic and in
    clean texts. At most ``count`` words of two letters or more are returned.
    """
    words = F.split(F.lower("text"), r"[\x20\x09-\x0D]+")
    earlier = F.concat(F.array(F.lit("")), words)
    pairs = (texts.select("toxic", F.explode(F.arrays_zip(words.alias("word"), earlier.alias("before")))
                          .alias("pair"))
             .select("toxic", _strip(F.col("pair.word")).alias("word"), "pair.before")
             .where(F.length("word").between(2, LONGEST)))
    contexts = (pairs.groupBy("word", "before").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("sure"))
                .groupBy("word").agg(F.sum("toxic").alias("toxic"),
                                     F.sum(1 - F.col("sure")).alias("clean"))
                .where("toxic >= 3").persist())
    most = contexts.agg(F.max(F.col("toxic") - F.col("clean"))).first()[0] or 0
    best = (contexts.where((F.col("toxic") >= max(3, most / 50)) & (F.col("toxic") > 4 * F.col("clean")))
            .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "word").limit(count)).collect()
    contexts.unpersist()
    return [r.word for r in best]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on about ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Without toxic examples,
    every text gets a low score.
    """
    usable = (labels.where(F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    share = min(1.0, rows / max(1, usable.count()))
    bucket = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1_000_000))
    chosen = usable.where(bucket < int(share * 1_000_000))
    # About ``rows`` pairs of numbers, so the join may copy them to every executor.
    texts = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
             .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    model = ToxicityModel(choose_landmarks(texts))
    words = model.words
    if not words:
        return model

    def witness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SentenceReader(Landmarks(words))
        for batch in batches:
            found = [s[s.max(axis=1).argmax()] if len(s) else np.zeros(len(words), np.float32)
                     for s in reader.sentences(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.tobytes() for f in found], pa.binary()), batch.column(1)],
                names=["sentence", "toxic"])

    table = texts.mapInArrow(witness, "sentence binary, toxic int").toPandas()
    toxic = table["toxic"].to_numpy(np.float64)
    if 0 < toxic.sum() < len(toxic):
        model.fit(np.frombuffer(b"".join(table["sentence"]), np.float32).reshape(len(table), -1), toxic)
    return model


def _scored(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """``rows`` with their last column, a text, replaced by its ``score``."""
    names = [*rows.columns[:-1], "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SentenceReader(Landmarks(model.words))
        for batch in batches:
            found: list[float] = []
            for start in range(0, batch.num_rows, 500):
                texts = batch.column(batch.num_columns - 1).slice(start, 500).to_pylist()
                found += [model.score(s) for s in reader.sentences([t or "" for t in texts])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())],
                                             names=names)

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(scan, f"{kept}, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row's whole text.

    NULL, empty and blank texts score like a text without any telling word.
    Repeated rows are scored separately; other columns are not read.
    """
    return _scored(docs.select("doc_id", "text"), model)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``limit``."""
    numbered = [F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(docs.columns)]
    scored = _scored(docs.select(*numbered, F.col("text").alias("text")), model)
    return scored.where(F.col("score") < limit).drop("score").toDF(*docs.columns)
