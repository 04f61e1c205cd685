"""Helpers for small test corpora. All texts, including abusive and corrupted ones, are synthetic."""

import random
import uuid
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa ré si to vu".split()
_COMMON_WORDS = "the of and to in a is that for it".split()
_RARE_WORDS = [
    "".join(parts) for size in (2, 3, 4) for parts in product(_SYLLABLES, repeat=size)
]

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc_no doc_hash name size count label words lines spans cut scan scores draw position "
    "scope least a.b"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r ", "one", "É \U0001f600 x\x00y z\x85"]


def words(rng: random.Random, count: int) -> list[str]:
    return [rng.choice(rng.choice([_COMMON_WORDS, _RARE_WORDS])) for _ in range(count)]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def make_documents(texts, **overrides) -> list[dict]:
    common_fields = {"lang": "en", "source": "web"} | overrides
    return [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        | common_fields
        for doc_id, text in enumerate(texts)
    ]


def with_edge_case_rows(rows: list[dict]) -> list[dict]:
    """Add edge-case texts, an all-null row, a null ID, a duplicate ID and a duplicate row."""
    rng = random.Random(len(rows))
    edge_case_rows = [
        row | {"doc_id": -1 - row["doc_id"]} for row in make_documents(EDGE_CASE_TEXTS)
    ]
    null_id_row, duplicate_id_row, duplicate_row = make_documents(
        generate_text(rng, 90) for _ in range(3)
    )
    null_id_row |= {"doc_id": None, "lang": None, "source": None}
    duplicate_row |= {"doc_id": 2**62}
    null_row = dict.fromkeys(DOCUMENT_SCHEMA.names)
    return [
        *rows,
        *edge_case_rows,
        null_row,
        null_id_row,
        duplicate_id_row,
        duplicate_row,
        duplicate_row,
    ]


def stored(work, rows: list[dict], schema: pa.Schema, name: str | None = None):
    """Write ``rows`` as a three-file Parquet table and read it back as a DataFrame."""
    folder = work.folder / f"{name or uuid.uuid4().hex}.parquet"
    folder.mkdir()
    for part in range(3):
        pq.write_table(
            pa.Table.from_pylist(rows[part::3], schema), folder / f"{part}.parquet"
        )
    return work.spark.read.parquet(str(folder))


def make_corpus_df(work, rows: list[dict], *result_columns: str):
    """Build a documents DataFrame with ``CONFLICTING_COLUMNS`` and ``result_columns`` added."""
    extras = {name: "extra" for name in (*CONFLICTING_COLUMNS, *result_columns)}
    schema = pa.schema(
        [*DOCUMENT_SCHEMA, *(pa.field(name, pa.string()) for name in extras)]
    )
    return stored(work, [row | extras for row in rows], schema)


def collect_checked_rows(df) -> list[dict]:
    """Collect the rows, dropping ``CONFLICTING_COLUMNS`` after checking they are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return rows
