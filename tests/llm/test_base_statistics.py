"""Compare the fixed quality rules with their reference SQL. The learned verdict has no SQL equivalent."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, run_sql
from wardcast.llm import queries


def test_query_matches_sql_on_sample_edge_case_and_long_texts(
    spark, sample, sample_texts, tmp_path
):
    # Add synthetic texts on both sides of the word-count threshold, plus a very long one.
    extra_texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 49, 7),
        prose(2, 50, 10),
        prose(3, 60_000),
    ]
    texts = sample_texts | dict(enumerate(extra_texts, max(sample_texts) + 1))
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample}/labels.parquet"), tmp_path / "labels.parquet"
    )

    expected = run_sql(str(tmp_path), queries.BASE_STATISTICS_SQL)
    assert_same_rows(
        queries.quality_verdicts(spark, str(tmp_path)).select(expected.column_names),
        expected,
    )
