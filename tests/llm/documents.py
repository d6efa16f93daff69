"""Synthetic documents for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Output and intermediate column names used by the jobs.
CONFLICTING_COLUMN_NAMES = """batch block clauses component_id copies copy_id count curve_index document epoch group_size held_out
    id keep_id kept key labels length n_tokens offset position row row_number salt score shard size slice slot start
    taken target text_sha256 toxic weight words""".split()


def make_random_text(n_words: int, seed: int, n_types: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_types)}" for _ in range(n_words))


def make_huge_text(seed: int = 0) -> str:
    """Generate a text of over 10 MB, which exceeds every job's slice and batch size."""
    return ". ".join(
        make_random_text(75_000, seed + part % 3, n_types=5000) for part in range(24)
    )


def make_edge_case_documents() -> list[dict]:
    """Return documents with nulls in each column, blank and very long texts, and duplicate texts, rows and ids."""
    rows = [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r", "en", None),
        (4, "One two", "en", "b"),
        (5, "One two", "de", "b"),
        (6, " one\nTWO ", "en", "c"),
        (7, "Éa b K İ ΟΔΟΣ 😀\x00x\x1cy z é <|endoftext|> it's", "fr", "é"),
        (8, make_random_text(30, seed=1), "en", "c"),
        (8, make_random_text(30, seed=1), "en", "c"),
        (9, make_random_text(40, seed=2), "de", "Z"),
        (9, make_random_text(50, seed=3), "de", "Z"),
        (None, make_random_text(20, seed=4), "en", "a"),
        (None, None, None, None),
        (-10, make_random_text(60_000, seed=5), "en", "b"),
        (11, "x" * 50_000, "de", None),
    ]
    return [dict(zip(SCHEMA.names, row)) for row in rows]


def write_documents(output_dir, rows: list[dict]) -> str:
    """Write the rows to documents.parquet, adding an extra column for each conflicting column name."""
    table = pa.Table.from_pylist(rows, SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)
