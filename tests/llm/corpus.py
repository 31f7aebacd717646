"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    _row a.b component ids kept key lot n n_words position score shingles size spans start target
    text_digest text_key token train""".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def random_text(n_words: int, seed: int) -> str:
    """Generate space-separated words of two to eight random letters."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "é"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows with nulls, duplicates, ties and extreme texts."""
    base_text = random_text(120, 1)
    passage = random_text(60, 2)
    texts = [
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", " \t\n") + " and more",
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "four words are few",
        "no\u00a0break\u2003or\x1cfile\x85separator ends a word \x00 😀 ÉÈ İ ß 漢字",
        f"{random_text(40, 3)}\n{passage}\n{random_text(40, 4)}",
        f"{passage}\n\n \n{random_text(90, 5)}\n\n{passage}",
        "again and " * 40,
        "a # b * c $ d % e & f | g < h > i j k",
        "x" * 3000,
        random_text(30_000, 6),
    ]
    sources = ["web", "Web", "books", None, "", "😀", "～"]
    rows = [
        (n, text, ["en", None][n % 2], sources[n % 7])
        for n, text in enumerate(texts, -3)
    ]
    duplicate_id_rows = [
        (100, random_text(30, 7), "en", "web"),
        (100, random_text(50, 8), "en", "web"),
    ]
    null_id_rows = [
        (None, base_text, None, None),
        (None, random_text(25, 9), "en", "books"),
        (None,) * 4,
    ]
    return [*rows, rows[0], rows[11], *duplicate_id_rows, *null_id_rows]


def _to_arrow(rows: Iterable[tuple]) -> pa.Table:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, ...) rows, adding `CONFLICTING_COLUMNS`."""
    return spark.createDataFrame(_to_arrow(rows))


def write_corpus_dir(data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write rows to a data directory's `documents` table, split across three Parquet files."""
    table = _to_arrow(rows)
    table_dir = data_dir / "documents.parquet"
    table_dir.mkdir()
    for part in range(3):
        row_indices = pa.array(range(part, len(table), 3), pa.int64())
        pq.write_table(table.take(row_indices), table_dir / f"{part}.parquet")
    return str(data_dir)


def read_documents(data_dir: str) -> list[tuple]:
    """Read (doc_id, text, lang, source) for every document in a data directory."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENTS_SCHEMA.names[:4]
    )
    return list(zip(*table.to_pydict().values()))
