"""Helpers for building and querying small synthetic corpora."""

import hashlib
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_test_data_path, rows_of

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "utf8",
        "lang": "utf8",
        "source": "utf8",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "utf8", "html": "utf8"})
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "benchmark": pa.schema({"item_id": "int64", "text": "utf8"}),
    "conversations": pa.schema(
        {"conv_id": "int64", "turn": "int64", "role": "utf8", "text": "utf8"}
    ),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row rank Key size origin quota copy match encoding score label count bucket first _slice a.b"
).split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def generate_text(seed, num_words=60):
    """Generate deterministic text from pseudowords mixed with English stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "is"])
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    )


def make_document(doc_id, text, lang="en", source="web"):
    length = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": length,
    }


def make_edge_case_documents():
    """Return rows with nulls in each column, empty and very long texts, duplicate rows and IDs."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\v\f\r", lang=None),
        make_document(4, "One", source=None),
        make_document(5, "one"),
        make_document(6, "ÄRGER im Büro 🙂\x00 日本語", lang="de", source="é"),
        make_document(7, "ärger im Büro 🙂\x00 日本語", lang="de", source="Z"),
        make_document(8, generate_text(8, 70_000)),
        make_document(9, "x" * 100_000),
        make_document(10, generate_text(10)),
        make_document(10, generate_text(10)),
        make_document(10, generate_text(11)),
        make_document(None, generate_text(12), lang=None, source=None),
        make_document(None, generate_text(10).upper()),
        make_document(-(2**63), generate_text(13)),
        make_document(2**63 - 1, generate_text(13).replace(" ", "\n")),
    ]


def table(spark, name, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[name].names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMAS[name]))


def write_corpus(corpus_dir, **tables):
    """Write every corpus table as Parquet, using an empty table for any that is omitted."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def stored(name, corpus_dir=None):
    return pq.read_table(
        f"{corpus_dir or get_test_data_path('sf0.01')}/{name}.parquet"
    ).to_pylist()


def query_rows(corpus_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_by_id(df, column, key="doc_id"):
    return {row[key]: row[column] for row in rows_of(df)}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_connected_components(items, are_linked):
    """Return the minimum ID in each (id, value) item's connected component, comparing all pairs."""
    components = []
    for index, (_, value) in enumerate(items):
        linked = [
            component
            for component in components
            if any(are_linked(value, items[n][1]) for n in component)
        ]
        components = [
            component for component in components if component not in linked
        ] + [sum(linked, [index])]
    min_id_by_index = {}
    for component in components:
        ids = [items[n][0] for n in component if items[n][0] is not None]
        min_id_by_index |= dict.fromkeys(component, min(ids, default=None))
    return [min_id_by_index[index] for index in range(len(items))]
