"""Small document tables, made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SPACES = "[^\x20\x09-\x0d]+"

#: Odd texts that every operator must stand.
ODD = [None, "", "   ", "\n\t", "one", "ÄÖ  　 x", "a​b ... !!! ", "\U0001f600 " * 40, "0" * 5000, "x " * 3000]


def words(text: str | None) -> list[str]:
    return re.findall(SPACES, text or "")


def invented(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    """Texts of random words; some share passages, some are near or exact copies."""
    r = random.Random(seed)
    bag = ["".join(r.choice("abcdefghijkl") for _ in range(r.randint(1, 7))) for _ in range(vocabulary)]
    passage = [r.choice(bag) for _ in range(60)]
    texts: list[str] = []
    for _ in range(n):
        own = [r.choice(bag) for _ in range(r.choice([3, 20, 60, 150]))]
        kind = r.random()
        if kind < 0.2:
            at, k = r.randrange(len(own)), r.randint(5, 60)
            own[at:at] = passage[:k]
        elif kind < 0.5 and texts:
            own = r.choice(texts).split()
            for _ in range(r.choice([0, 0, 1, 2, 6])):
                own[r.randrange(len(own))] = r.choice(bag)
        texts.append(r.choice([" ", "\n", "  "]).join(own))
    return texts


def documents(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    """``doc_id`` from 0, ``text``, and further string columns."""
    rows = list(zip(range(len(texts)), texts, *columns.values(), strict=True))
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in columns)]))
