"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_dir, collect_rows, table

DOCUMENT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"
NAN, INF = float("nan"), float("inf")

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "score",
    "copies",
    "bucket",
    "lines",
    "numbers",
    "spans",
    "start",
    "kind",
    "node",
    "content",
    "pool",
    "rank",
    "fingerprint",
    "text_hash",
    "threshold",
    "_salt",
    "_slice",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    return add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in `CONFLICTING_COLUMNS`, plus one with a dot in its name."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a standard table as a list of tuples."""
    return collect_rows(
        pq.read_table(
            f"{get_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
        )
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate `num_words` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices("abcdeéfgh", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component, using depth-first search."""
    neighbours = defaultdict(list)
    component_by_node = {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node
