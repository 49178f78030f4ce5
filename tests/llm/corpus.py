"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import rows_of

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a band block bucket budget class_id content count digest draw epoch gap group kind label more n_tokens n_words "
    "new offset origin part position prefix quality row score shard size slot start starts tie value votes weight "
    "_lane _slice"
).split()


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeioubdkmr")
    words = (
        str(rng.randrange(vocabulary) + 1000).translate(digit_to_letter)
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (i % 12 == 11 or i == num_words - 1)
        for i, word in enumerate(words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng = random.Random(seed)
    words = split_on_whitespace(text)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [f"x{rng.randrange(10**6)}"], [words[i], f"y{rng.randrange(10**6)}"]]
        )
    return " ".join(words)


def documents(spark, texts: dict | list, sources: list | None = None) -> DataFrame:
    """Build a three-partition documents DataFrame from an ID-to-text dict or a list of (ID, text) pairs."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        "source": pa.array(sources or [None] * len(pairs), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in df.columns
    ]
    return df.withColumns({name: F.create_map(F.lit(name), F.lit(1)) for name in names})


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = rows_of(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}


def run_corpus_query(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


LONG_TEXT = generate_text(300_000, seed=99, vocabulary=40_000)

# EDGE_CASE_ROWS deduplicated to one row per ID, as seen by operators keyed on doc_id.
EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: " \t\r\n\x0b\x0c",
    4: "one",
    5: "naïve\u00a0café \x00 漢字 🙂 \u2028 ΟΔΟΣ İ e\u0301 <|endoftext|> it's \x1c\x85",
    6: LONG_TEXT,
    7: "z" * 20_000,
    8: generate_text(60, seed=1),
    9: "z " + generate_text(60, seed=2),
    -(2**62): generate_text(60, seed=3),
}
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (8, EDGE_CASE_TEXTS[8]),
    (9, generate_text(60, seed=4)),
    (None, generate_text(60, seed=5)),
    (None, None),
]
