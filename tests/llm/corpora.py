"""Small test corpora and reference tokenizers. All texts in these tests are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

# Null, empty, blank, single-word, non-ASCII, control characters, very long words, very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École école İ ß \u00a0 \u2003x \x85y 🌿",
    "a\x00b \x1c c_d e-f `g` {h} \x7f",
    "x" * 70_000 + "a " + "x" * 70_000 + "b",
    "echo " * 30_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def random_text(rng: random.Random, num_words: int, alphabet: str = "aeinorstl") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: F.lit("clash") for name in names})
