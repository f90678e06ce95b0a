"""Token ids of whole texts, as little-endian unsigned 32-bit bytes.

The ``tokenizers`` library spends most of its time on bookkeeping per word,
and a corpus repeats its words. Texts are therefore cut where the byte-level
pre-tokenizer cuts in any case (before a single space, around a single
newline), each distinct word is encoded once per worker, and the ids are
joined from a bounded memo. Arrow finds the distinct words of many texts and
joins their ids, so Python handles a word once for all of these texts. Texts with
runs of white space, or with a token the tokenizer adds to its vocabulary such as
<|endoftext|>, are encoded whole. The ids are those of the library for the whole text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopcast.llm.word_memo import MEMO_BYTES, WordMemo

DEFAULT_FILE = "byte_bpe_50k.json"
WORDS_AT_ONCE = 20_000
# The pre-tokenizer cuts between a letter and marks that follow it.
MARKS = "!#$%&()*+,-./:;<=>?@[]^_`{|}~\"'"
_RUN_OF_SPACE = re.compile(r"[ \n](?=\s)")
_encoders: dict[str, "TextEncoder"] = {}


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text, by default from ``$TOKENIZER_DIR``.

    Jobs read it once and send it to the workers with their function, so the
    file need not exist on every machine; it is a few MB at most.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def text_encoder(definition: str) -> "TextEncoder":
    """This worker's encoder for a tokenizer definition, built on first use."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


class TextEncoder:
    """Byte-level BPE encoding with a bounded memo of word ids.

    A memo key is a word without the space before it, or a newline and the
    word after it.
    """

    def __init__(self, definition: str, memo_bytes: int = MEMO_BYTES) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.memo = WordMemo(memo_bytes)
        self.latest: list[str] = []
        vocabulary = self.tokenizer.get_vocab()
        # By id: whether the token begins with a space or newline, as only the first of a word does.
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for name, i in vocabulary.items() if name[:1] in ("Ġ", "Ċ")]] = True
        self.newline_bytes = len(self._whole("\n"))

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()

    def _ids_of(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct memo keys, encoded as one text per 20,000."""
        found = {}
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start:start + WORDS_AT_ONCE]
            spaced = [w if w[:1] == "\n" else " " + w for w in part]
            coded, = self.tokenizer.encode_batch_fast(["".join(spaced)], add_special_tokens=False)
            ids = np.asarray(coded.ids, "<u4")
            begin = np.flatnonzero(self.begins[ids])
            if len(begin) != len(part):  # Words that are white space alone were joined with the next.
                found.update(zip(part, map(self._whole, spaced)))
                continue
            data, ends = ids.tobytes(), [*(begin * 4).tolist(), 4 * len(ids)]
            found.update(zip(part, [data[i:j] for i, j in zip(ends, ends[1:])]))
        return found

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode words not met before, apart from the marks that end them, and remember both forms."""
        parts = {w: (core, w[len(core):]) for w in words
                 if (core := w.rstrip(MARKS)) != w and core[-1:].isalpha() and core[-1] < "\u0250"}
        new = {w for w in words if w not in parts}
        new.update(core for core, _ in parts.values() if core not in self.memo)
        found = self._ids_of(list(new))
        marks = {m: self._whole(m) for m in {m for _, m in parts.values()}}
        known = self.memo.get
        found.update({w: (found.get(core) or known(core)) + marks[m] for w, (core, m) in parts.items()})
        self.memo.remember(found)
        return found

    def _joined(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that may be cut into words."""
        lines = pa.array(["\n" + t.replace("\n", " \n") for t in texts], pa.large_string())
        split = pc.split_pattern(lines, " ")
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.memo.get, words))
        missing = [i for i, known in enumerate(ids) if known is None]
        if missing:
            found = self._learn([words[i] for i in missing])
            for i in missing:
                ids[i] = found[words[i]]
        self.latest = words
        each = pa.array(ids, pa.large_binary()).take(coded.indices)
        places = np.frombuffer(each.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(each.buffers()[2])
        return [bytes(data[i + self.newline_bytes:j]) for i, j in zip(places, places[1:])]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        self.memo.make_room(self.latest)
        texts = list(texts)
        cut = [not (t[:1].isspace() or t[-2:].isspace() or _RUN_OF_SPACE.search(t) or self.added.search(t))
               for t in texts]
        joined = iter(self._joined([t for t, c in zip(texts, cut) if c]) if any(cut) else ())
        return [next(joined) if c else self._whole(t) for t, c in zip(texts, cut)]
