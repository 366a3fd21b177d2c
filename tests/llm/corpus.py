"""Small synthetic test corpora and the reference implementations used to verify results."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ly", "and"],
    "de": ["sch", "ung", "ein", "ü", "keit", "zu"],
    "ru": ["ст", "но", "ен", "ов", "ый", "пр"],
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "document",
        "keep",
        "lines",
        "slice",
        "draw",
        "pool",
        "node",
        "host",
        "salt",
    ),
    *("before", "total", "copy", "id", "ids", "size", "count", "position", "a.b"),
]
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def generate_text(rng: random.Random, words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows with unique ids and a range of edge-case texts."""
    rng = random.Random(1)
    boilerplate = "All Rights Reserved by the ÉDITEUR"
    texts = [
        None,
        "",
        " \t\n\r",
        "\n\n",
        "x",
        "123 456 !!!",
        "É é İ ſ K \x1c",
        "🙂 ▁ </s>",
    ]
    texts += [
        generate_text(rng, 30_000),
        "a" * 5_000,
        "again and " * 500,
        f"{boilerplate}\n" * 150,
    ]
    texts += [generate_text(rng, 60)] * 5
    rows = [(text, "en") for text in texts]
    for i in range(90):
        lang = rng.choice(list(SYLLABLES))
        lines = [
            generate_text(rng, rng.randint(3, 40), lang)
            for _ in range(rng.randint(1, 4))
        ]
        rows.append(
            ("\n".join(lines + [boilerplate] * (i % 3 == 0)), lang if i % 9 else None)
        )
    sources = ["hot", "hot", "b", "c", "É", None]
    return [(3 * i - 20, *row, rng.choice(sources)) for i, row in enumerate(rows)]


def make_documents_with_duplicates() -> list[tuple]:
    """Return the edge-case documents plus duplicate rows, duplicate ids and null ids."""
    rows = make_edge_case_documents()
    duplicate_id_row = (rows[20][0], *rows[33][1:])
    return [
        *rows,
        *rows[12:19],
        duplicate_id_row,
        (None, *rows[30][1:]),
        (None,) * 4,
        (None,) * 4,
    ]


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) rows; the last two are optional."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from `rows`, with the `CONFLICTING_COLUMNS` added."""
    return add_conflicting_columns(spark.createDataFrame(make_document_table(rows)))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def conflicting_columns_preserved(rows: list[dict]) -> bool:
    """Return whether all `CONFLICTING_COLUMNS` still hold their original values."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def write_documents(folder: Path, rows: list[tuple]) -> Path:
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    return folder


def read_records(folder: Path, table: str = "documents") -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def query_documents(folder: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(folder / "documents.parquet"))
        return connection.sql(sql).to_arrow_table()


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Return the lowest node in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def min_ids_by_group(ids: list[int | None], groups: list[int]) -> list[int | None]:
    """Return the minimum non-null id in each item's group."""
    min_ids = {}
    for item_id, group in zip(ids, groups):
        if item_id is not None:
            min_ids[group] = min(item_id, min_ids.get(group, item_id))
    return [min_ids.get(group) for group in groups]
