"""Results remembered by word, within a limit of bytes for each Python worker.

Spark keeps its Python workers between tasks, and with them what a task has
remembered. One memo at a time may therefore hold words in a worker: another one
that begins to fill empties it first.
"""

from __future__ import annotations

import sys
import weakref
from collections.abc import Iterable

MEMO_BYTES = 80_000_000
BYTES_PER_WORD = 100  # of a dictionary entry, besides its word and value
_filled: list[weakref.ref["WordMemo"]] = []


class WordMemo(dict):
    """A dictionary by word that is emptied when it would exceed ``most_bytes``."""

    __slots__ = ("most_bytes", "used", "__weakref__")

    def __init__(self, most_bytes: int = MEMO_BYTES) -> None:
        super().__init__()
        self.most_bytes, self.used = most_bytes, 0

    def clear(self) -> None:
        super().clear()
        self.used = 0

    def make_room(self, latest: Iterable[str] = ()) -> None:
        """Empty another memo that fills this worker, and this one if it is full.

        The words of ``latest`` stay, unless they fill half of the limit alone.
        """
        if not _filled or _filled[0]() is not self:
            if _filled and (other := _filled[0]()) is not None:
                other.clear()
            _filled[:] = [weakref.ref(self)]
        if self.used > self.most_bytes:
            kept = {w: self[w] for w in latest if w in self}
            self.clear()
            if _size(kept) < self.most_bytes / 2:
                self.remember(kept)

    def remember(self, found: dict) -> None:
        """Add ``found``, whose words are new."""
        self.update(found)
        self.used += _size(found)


def _size(found: dict) -> int:
    return BYTES_PER_WORD * len(found) + sum(map(sys.getsizeof, found)) + sum(map(sys.getsizeof, found.values()))
