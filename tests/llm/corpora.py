"""Synthetic test documents. All words are invented, and malformed records are intentional."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests import made_up

Document = tuple[int | None, str | None]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "kept",
        "row",
        "key",
        "hash",
        "count",
        "copies",
        "rank",
        "position",
        "shard",
    ),
    *(
        "label",
        "words",
        "ids",
        "node",
        "fingerprint",
        "findings",
        "_lane",
        "_block",
        "a.b",
    ),
)


def generate_text(
    seed: int, num_words: int = 80, syllables: str = "ba de ki lo mu na"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "oNE"),
    (6, "two  Words"),
    (
        7,
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE} ONE",
    ),
    (8, "\N{LATIN SMALL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE} one"),
    (9, "\N{KELVIN SIGN}\N{NO-BREAK SPACE}\N{GRINNING FACE} nul\x00here \x1c\x85 it's"),
    (10, generate_text(1)),
    (10, generate_text(1)),
    (11, generate_text(1).upper()),
    (None, generate_text(2)),
    (None, "one"),
    (-(2**63), generate_text(3, 30_000)),
    (2**63 - 1, generate_text(3, 30_000) + " coda"),
    (12, "x" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a three-partition DataFrame with conflicting columns that must not affect results."""
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    df = made_up.make_df(spark, records, {"doc_id": "bigint", "text": "string"})
    return with_conflicting_columns(df.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, lit("other")))


def folded(text: str | None) -> bytes:
    return (text or "").encode().lower()


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", folded(text))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
