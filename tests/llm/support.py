"""Small tables and plain-Python versions that the operators are compared with."""

from __future__ import annotations

import random
from pathlib import Path

DOCS = "doc_id long, text string, source string, size string, n_lines int"


def odd_documents() -> list[tuple]:
    """Made-up documents: NULLs, blanks, ties, repeated rows and one long text.

    The last two columns carry names that operators also use for results.
    """
    rng = random.Random(5)
    words = ["Alpha", "beta", "été", "GAMMA", "delta,", "x", "naïve", "日本"]
    prose = [" ".join(rng.choices(words, k=rng.randint(3, 60))) for _ in range(25)]
    texts = [None, "", " ", "\n", "a  b\t c\n\n", "  \x1c ", "Shared Line\nown words here",
             prose[0], prose[0], "\n".join(prose), " ".join(rng.choices(words, k=20_000))]
    texts += [f"{p}\n shared LINE \nÉcole" for p in prose]
    rows = [(i, t, [None, "a", "b", "", "é"][i * i % 5], "clash", i) for i, t in enumerate(texts)]
    return rows + [rows[7], rows[7], rows[0], (3, "another text with the same id", "a", None, None)]


def table_rows(folder: str | Path, name: str, *columns: str) -> list[tuple]:
    """Columns of a Parquet table as tuples."""
    import pyarrow.parquet as pq
    found = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pydict()
    return list(zip(*(found[c] for c in columns)))
