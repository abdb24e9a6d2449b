"""Small test corpora for the text operators. All texts are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import data_folder

Doc = tuple[int | None, str | None]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "node",
    "host",
    "line",
    "ids",
    "signals",
    "kept",
    "block",
    "row_number",
    "digest",
    "a.b c",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: Hashable, n_words: int) -> str:
    """Generate deterministic random text. Different seeds rarely share words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: Hashable, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text((seed, position), 1)
    return " ".join(words)


def edge_case_docs() -> list[Doc]:
    """Return documents covering nulls, blanks, special characters, very long text, duplicate IDs and duplicate rows."""
    duplicate_doc = (-5, random_text("twice", 60))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r "),
        (
            -4,
            "  No\u00a0break ΣΟΦΟΣ İi e\u0301 \x00nul \x1f\x85\u2028 😀 ▁ <s> <|endoftext|> it's... ok.,\r\n終わり。 ",
        ),
        duplicate_doc,
        duplicate_doc,
        (-6, random_text("one", 50)),
        (-6, random_text("other", 50)),
        (None, random_text("no id", 50)),
        (None, None),
        (-7, random_text("long", 30_000)),
        (-8, "x" * 5_000),
        (2**62, "word"),
    ]


def sample_docs(n: int) -> list[Doc]:
    """Return the first `n` documents of the sample corpus."""
    arrow_table = pq.read_table(f"{data_folder('sf0.01')}/documents.parquet").slice(
        0, n
    )
    return list(zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist()))


def table(spark, rows: Iterable[Sequence], *columns: str) -> DataFrame:
    """Create a three-partition DataFrame with an ID column and string columns, plus `CONFLICTING_COLUMNS`."""
    schema = pa.schema(
        [(columns[0], pa.int64()), *((name, pa.string()) for name in columns[1:])]
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        )
    )
    return df.repartition(3).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def create_docs_df(spark, docs: Iterable[Doc]) -> DataFrame:
    return table(spark, docs, "doc_id", "text")


def connected_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
