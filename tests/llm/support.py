"""Helpers for building small test corpora. All text here is synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CLASHING_NAMES = (
    "document row copy start size score label first bucket fingerprint shard entry weight token "
    "count items words ids digest page lane id vector metadata _salt _range"
).split()

# Synthetic insults. All but the first are benign when their words are reordered.
TOXIC_PHRASES = ["grobnik", "soggy turnip", "go {} yourself"]
BENIGN_PHRASES = ["", "turnip soggy", "yourself {} go"]


def random_text(rng: random.Random, num_words: int, vocabulary: int = 400) -> str:
    """Return ``num_words`` words sampled uniformly from a synthetic vocabulary."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents(texts) -> list[dict]:
    """Build one document per text, with sequential IDs."""
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def edge_case_documents() -> list[dict]:
    """Return documents with nulls in every column, blank and huge texts, duplicate IDs and rows."""
    rng = random.Random(5)
    duplicate_row = {"doc_id": 7, "text": random_text(rng, 90), "source": "b"}
    return [
        {},
        {"doc_id": 1, "source": "a"},
        {"doc_id": 2, "text": "", "source": "a"},
        {"doc_id": 3, "text": " \t\r\n\x0b\x0c", "source": "blank"},
        {"doc_id": -4, "text": "One", "source": "B"},
        {
            "doc_id": 5,
            "text": "ÉTÉ été Straße 漢字 🙂 a\x00b, it's  OK.",
            "source": "é",
        },
        {"doc_id": 6, "text": random_text(rng, 200_000, 10**6), "source": "a"},
        duplicate_row,
        duplicate_row,
        {"doc_id": 7, "text": random_text(rng, 70), "source": "b"},
        {"text": random_text(rng, 60)},
        {"text": random_text(rng, 50), "source": "b"},
        {"doc_id": 2**62, "text": "x" * 5000},
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that share the operators' internal names and must not affect their results."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def make_corpus_df(spark, rows: list[dict]) -> DataFrame:
    """Build a three-partition corpus DataFrame with clashing columns; missing fields are null."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT))
    return with_clashing_columns(df).repartition(3)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalize_rows(rows) -> list[str]:
    """Convert tuples or Spark rows to sorted strings for order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def make_labelled_examples(count: int, seed: int) -> tuple[list[dict], list[tuple]]:
    """Generate documents and their toxicity labels; about a quarter contain an insult."""
    rng = random.Random(seed)
    labels = [(doc_id, int(rng.random() < 0.25)) for doc_id in range(count)]
    texts = (
        f"{random_text(rng, rng.randrange(80))} "
        f"{rng.choice(TOXIC_PHRASES if toxic else BENIGN_PHRASES).format(random_text(rng, 1))} {random_text(rng, 9)}"
        for _, toxic in labels
    )
    return make_documents(texts), labels


def read_tokenizer_definition(name: str = "byte_bpe_50k") -> str:
    """Read a tokenizer's JSON definition from ``TOKENIZER_DIR``."""
    return (Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json").read_text(
        encoding="utf-8"
    )
