"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "two words",
    "  Spaces\tand\x0bother\x0cblanks \r\n around  ",
    "no\u00a0break\u2003here\x1cnor\x85there",
    "ÉCOLE İstanbul ẞ 日本語のテキスト 😀😀 a\u0301 \ufeff\x00 end",
    "it's <|endoftext|> and <s> <unk> <0x41> they'll 've",
    "a b c a b c a b c\nsame\nsame\n \n \nsame ",
    "x" * 3000 + " " * 70 + "y",
]


def prose(seed: int, words: int = 120, words_per_line: int = 15) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllables = "ba ko ri mu sen ta lo vi dar en ush pe".split()

    def generate_word() -> str:
        letters = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return letters + rng.choices(["", ",", "."], [12, 1, 1])[0]

    lines = (
        " ".join(generate_word() for _ in range(words_per_line))
        for _ in range(words // words_per_line)
    )
    return "\n".join(map(str.capitalize, lines))


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(
        {
            name: F.lit("clutter")
            for name in ("row", "key", "count", "node", "odd.name", *names)
        }
    )


def reference_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_runs_in_jvm(df: DataFrame) -> None:
    assert not [
        marker
        for marker in ("Python", "Arrow", "Pandas", "ExistingRDD")
        if marker in get_executed_plan(df)
    ]


@contextmanager
def many_tasks(spark: SparkSession, count: int = 11) -> Iterator[None]:
    """Use `count` shuffle partitions and disable AQE coalescing and auto-broadcast joins to mimic large inputs."""
    overrides = {
        "spark.sql.shuffle.partitions": str(count),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
