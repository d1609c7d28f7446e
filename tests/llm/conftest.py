import os
from pathlib import Path

import pytest

# Python workers import the package from here, wherever the tests are started.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

WORDS = [a + b for a in ("ta", "ri", "mo", "ke", "su", "la", "ne", "po", "vi", "zu") for b in ("n", "rel", "st", "mi", "do", "x", "ing")]


@pytest.fixture(scope="session")
def prose():
    """Invented text of any length: ``prose(words, seed)``."""
    import random

    def make(words: int, seed: int) -> str:
        pick = random.Random(seed)
        return " ".join(pick.choice(WORDS) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def corpus(spark, prose):
    """Made-up documents with copies, near copies, shared passages, and null, empty and very long texts."""
    base, passage = prose(120, 1), prose(60, 2)
    near = base.split(" ")
    near[60] = "other"
    rows = [
        (0, base), (1, base), (2, " ".join(near)), (3, prose(90, 3) + "\n" + passage), (4, passage + "\t" + prose(80, 4)),
        (5, None), (6, ""), (7, " \n "), (8, "Three short words"), (9, "three SHORT words"), (10, prose(6000, 5)),
        (11, "same words again " * 40), (12, prose(30, 6).replace(" ", " ### ")), (13, "x" * 5000), (14, "Édité déjà vu à Noël, 🙂 ok"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "doc_id").cache()
