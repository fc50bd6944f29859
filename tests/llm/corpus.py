"""Synthetic documents, and edge-case rows that every operator must handle."""

import random
from collections.abc import Sequence
from types import ModuleType

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tableshift.sources.scan import create_literal_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ing ly wh".split(),
    "de": "sch ung keit ein ber ü ß ö ach ver ge zu".split(),
    "ru": "ст но то на ен ов ни ра во ко ро ы".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    " Two\tWORDS ",
    "ÀB ß İ ΟΔΟΣ a\u00a0b c\x1cd\x85e e\u0301 \x00 🙂 漢字",
    "12345 !!! ???",
    "same line here\n\n \nsame line here\nsame line here \n",
]
# Names that the operators use for their temporary columns.
CONFLICTING_COLUMNS = "id row group lane number part order digest place run copy found first key all".split()


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{lang}{seed}")
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "".join(
        token + rng.choice([" "] * 8 + [". ", ".\n"]) for token in tokens
    ).strip()


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts, with ids from 0 and conflicting column names."""
    return add_conflicting_columns(
        create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, a dotted name and an unorderable type; repartition."""
    extra_cols = {name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
    return df.withColumns(extra_cols | {"tags": expr("map('k', 1)")}).repartition(3)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table of the sample corpus without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def spy_on_bucket_sizes(monkeypatch: pytest.MonkeyPatch, operator: ModuleType) -> list:
    """Return a list that records the bucket sizes each time the operator buckets its rows."""
    recorded_sizes = []
    assign_buckets = operator._in_lanes

    def assign_and_record(*args):
        df, sizes = assign_buckets(*args)
        recorded_sizes.append(sizes)
        return df, sizes

    monkeypatch.setattr(operator, "_in_lanes", assign_and_record)
    return recorded_sizes


def compute_connected_components(nodes: Sequence, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
