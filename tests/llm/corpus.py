"""Builders for small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus some that need quoting in SQL.
CLASHING_COLUMNS = (
    "score",
    "lang_pred",
    "spans",
    "row",
    "doc",
    "tokens",
    "pivot",
    "count",
    "utf8",
    "source_a",
    "kept",
    "rule",
    "n_words",
    "matches",
    "token_ids",
    "decoded",
    "is_duplicate",
    "class_id",
    "id",
    "_salt",
    "odd.name",
    "a `b`",
)


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Texts with different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_colliding_words() -> tuple[str, str]:
    """Return a Thue-Morse word and its complement, which collide under any 64-bit polynomial hash."""
    return tuple(
        "".join(letters[position.bit_count() % 2] for position in range(1024))
        for letters in ("ab", "ba")
    )


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at ``positions`` replaced by new ones."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{position}x{len(positions)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list[str | None], lang: str | None = "en"
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, a duplicate row and a duplicate id."""
    typical_text = random_text(1, 80)
    return [
        (0, typical_text, "en", "web", 1),
        (0, typical_text, "en", "web", 1),
        (1, None, "en", "web", None),
        (2, "", None, None, 0),
        (3, " \n\t ", "en", "web", 4),
        (4, "12345 !!! 67", "en", "web", 12),
        (5, random_text(2, 60), None, "web", 1),
        (5, random_text(3, 60), "en", "web", 1),
        (None, random_text(4, 60), "en", "web", 1),
        (6, random_text(5, 120_000), "en", "web", 1),
        (7, "ü" * 30_000, "de", "web", 1),
        (8, "naïve \x00 😀 İstanbul ΟΔΟΣ 中文 e\u0301", "en", "web", 1),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from `make_edge_case_rows`, adding the `CLASHING_COLUMNS` set to ``"mine"``."""
    extra_columns_ddl = "".join(
        f", `{name.replace('`', '``')}` string" for name in CLASHING_COLUMNS
    )
    rows = [(*row, *["mine"] * len(CLASHING_COLUMNS)) for row in make_edge_case_rows()]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA + extra_columns_ddl).coalesce(2)


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def table(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()
