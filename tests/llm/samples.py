"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topuplens.llm.documents import ddl_to_arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "...",
    "One",
    "ÉCOLE école\xa0K K",
    "a\x00b\x1cc 😀",
]
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc row count size rank score features fingerprint keeper hashes length position start end "
    "origin run block weight words unit n value file ordinal space point digest id bucket path"
).split()


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with at most three partitions, adding all of ``CLASHING_COLUMNS``."""
    schema = ddl_to_arrow_schema(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame. Omitted trailing columns are null."""
    return table(spark, "doc_id long, text string, lang string, source string", rows)


def make_rows_with_edge_cases(texts: Iterable[str | None]) -> list[tuple]:
    """Enumerate the given and edge-case texts; add a duplicate row, a reused id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, rows[2][1]), (None, rows[0][1]), (None, rows[3][1])]


def generate_prose(
    rng: random.Random, n_words: int, syllables: str = "ta ne ri mo su la ke po"
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[i : i + 9]).capitalize() for i in range(0, n_words, 9))
    return ". ".join(sentences) + "."


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
