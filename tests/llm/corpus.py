"""Small test corpora. All texts, addresses, numbers and insults are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime import create_local_df


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tas vu po sel dar ni"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "12 345 ?!",
    "One",
    "It's  Two\n\n  WORDS, isn't it.  ",
    "ÉÀ ß İstanbul non breaking  em \u3000 wide é \x1c\x85 nul\0byte",
    "日本語のテキスト、 カタカナ 🍜🍜 👩\u200d👩\u200d👧 Привет мир ٣٤٥",
    "<|endoftext|> stands in the text",
    "a" * 50_001,
    generate_text(0, 40_000),
]
# All edge-case texts, plus a duplicate row, a duplicate key with different text, a null key and boundary-value keys.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "One"),
    (5, "another text under the same key"),
    (None, "a text without a key"),
    (-(2**63) + 1, "the lowest key"),
    (2**63 - 1, "the highest key"),
]
# Names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "Predicted",
        "lang_pred",
        "fingerprint",
        "spans",
        "sanitised",
        "key",
        "id",
        "count",
        "root",
        "term",
    ),
    *(
        "host",
        "rule",
        "bucket",
        "vector",
        "shard",
        "_record",
        "_identity",
        "_copy",
        "_findings",
        "_row",
        "a.b",
    ),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    values = (
        pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def collect_sorted(rows: Iterable) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
