"""Shared test helpers: small edge-case corpora and brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import records

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Synthetic test data: malformed, blank and unusual texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   WORDS\n",
    "a a a a a a a a a a a a a a a a a a a a",
    "no break em\x1cfile\x85next line\x00nul",
    "İstanbul ΟΔΟΣ Straße ǅ é ﬁ 漢字かな 😀👍🏽 \U0010ffff",
    "it's <|endoftext|>x<s></s> <unk> <0x0A> ▁ 12,345.6 #$%&*|",
]

# Names that operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "count",
        "key",
        "node",
        "root",
        "lane",
        "start",
        "document",
        "content",
        "host",
        "lines",
    ),
    *(
        "_result",
        "_RANK",
        "_key",
        "_place",
        "_our_document",
        "_their_document",
        "_n_words",
        "a.b",
    ),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def generate_text(rng: random.Random, n_words: int, line_words: int = 12) -> str:
    """Generate ``n_words`` random words, with up to ``line_words`` per line."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "tu",
        "ré",
        "sha",
        "vo",
        "pi",
        "der",
        "an",
        "ing",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Build edge-case and very long documents, duplicate rows, and duplicate/null/extreme ids."""
    rng = random.Random(1)
    rows = [
        (first_id + i, text, [None, "odd"][i % 2])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (first_id + 50, generate_text(rng, 70), "odd")
    return [
        *rows,
        *(duplicate_row, duplicate_row, duplicate_row),
        (first_id + 50, generate_text(rng, 60), "odd"),
        (first_id + 51, generate_text(rng, 80_000), None),
        (None, duplicate_row[1], "odd"),
        (None, generate_text(rng, 55), None),
        (None, None, None),
        (-(2**63), generate_text(rng, 52), ""),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source)`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def run_with_conflicting_columns(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame, *output_columns: str
) -> list[dict]:
    """Return the operator's rows, asserting it keeps conflicting columns and leaks no others."""
    extra_columns = [
        F.lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)
    ]
    result = operator(df.select("*", *extra_columns))
    assert sorted(result.columns) == sorted(
        [*df.columns, *CONFLICTING_COLUMN_NAMES, *output_columns]
    )
    result_rows = records(result)
    assert all(
        row.pop(name) == name
        for row in result_rows
        for name in CONFLICTING_COLUMN_NAMES
    )
    return result_rows


def find_component_ids(
    ids: Sequence[int | None], neighbours: Sequence[Iterable[int]]
) -> list:
    """Return the minimum id in each row's connected component, or None if all its ids are null."""
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, frontier = {start}, [start]
            while frontier:
                unvisited = set(neighbours[frontier.pop()]) - visited
                visited |= unvisited
                frontier += unvisited
            min_id = min(
                (ids[node] for node in visited if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(visited, min_id)
    return [component_ids[node] for node in range(len(ids))]


def runs_python(plan: str) -> bool:
    return bool(re.search("Python|Pandas|Arrow", plan))
