"""Tests for license detection. All copyright holders are fictional."""

from __future__ import annotations

import textwrap
from importlib import metadata

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_in_jvm,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import apply_column_function, collect_sorted
from wardcast.llm import license_catalog as catalog
from wardcast.llm import queries
from wardcast.llm.licenses import build_license_digests, scan_licenses, text_digest


def run_license_scan(spark, texts, **options) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted(
            scan_licenses(make_documents(spark, texts), **options)
        )
    ]


def test_full_text_match_ignores_case_formatting_holder_and_spelling_variants(spark):
    bsd_text = catalog.BSD_TEMPLATE.format(third_clause=catalog.BSD_THIRD_CLAUSE)
    texts = [
        f"MIT License\n\nCopyright (c) 2031 Example Ltd\n{catalog.MIT_TEXT}",
        "© Ann Example\r\n"
        + catalog.MIT_TEXT.upper()
        .replace("SUBLICENSE", "SUB-LICENCE")
        .replace('"', "”"),
        textwrap.indent(
            textwrap.fill(catalog.MIT_TEXT.replace(" and ", " & "), 31), " * "
        ),
        "Copyright 2031, Example\nAll rights reserved.\n"
        + bsd_text.replace("1. ", "* ").replace("HOLDER OR", "OWNER OR"),
        catalog.BSD_TEMPLATE.format(third_clause=""),
        textwrap.indent(catalog.APACHE_HEADER.replace("http:", "https:"), "# "),
    ]
    expected = ["MIT", "MIT", "MIT", "BSD-3-Clause", "BSD-2-Clause", "Apache-2.0"]
    assert run_license_scan(spark, texts) == [
        ([name], name, "permissive") for name in expected
    ]


def test_allows_copyright_holder_names_inside_clauses(spark):
    bsd_text = (
        catalog.BSD_TEMPLATE.format(third_clause=catalog.BSD_THIRD_CLAUSE)
        .replace("the copyright holder nor", "Example\nLtd. nor")
        .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE LTD")
        .replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS", "ANN EXAMPLE")
    )
    texts = [
        f"Copyright {{yyyy}} Example\n\nAll rights reserved.\n{bsd_text}",
        bsd_text.replace("without specific", "with"),
    ]
    assert run_license_scan(spark, texts) == [
        (["BSD-3-Clause"], "BSD-3-Clause", "permissive"),
        ([], None, None),
    ]


def test_matches_long_licenses_by_digest_only(spark):
    # `packaging` is a pytest dependency and ships the Apache license without its appendix.
    (apache,) = [
        file.read_text()
        for file in metadata.files("packaging")
        if file.name == "LICENSE.APACHE"
    ]
    texts = [
        apache,
        apache.replace("END OF TERMS AND CONDITIONS", ""),
        apache.replace("royalty-free", "paid"),
    ]
    assert [row[1] for row in run_license_scan(spark, texts)] == [
        "Apache-2.0",
        "Apache-2.0",
        None,
    ]
    custom_licenses = [
        catalog.License(
            "House",
            "reserved",
            digests=apply_column_function(
                spark, text_digest, "string", ["For staff only."]
            ),
        )
    ]
    assert run_license_scan(spark, ["FOR STAFF ONLY"], licenses=custom_licenses) == [
        (["House"], "House", "reserved")
    ]


def test_modified_terms_mentions_and_edge_case_texts_do_not_match(spark):
    modified_text = catalog.MIT_TEXT.replace("free of charge", "for a fee")
    texts = [
        modified_text,
        "It is not released under the MIT License.",
        *EDGE_CASE_TEXTS,
    ]
    assert run_license_scan(spark, texts) == [([], None, None)] * len(texts)


def test_detects_headers_and_notices_anywhere_and_reports_strictest_terms(spark):
    texts = [
        f"{prose(0, 300_000)}\nReleased under the MIT licence.\nLicensed under CC BY-NC 4.0",
        f"{textwrap.indent(catalog.MPL_HEADER, '// ')}\n\n\nint main() {{}}",
    ]
    assert run_license_scan(spark, texts) == [
        (["CC-BY-NC-4.0", "MIT"], None, "non_commercial"),
        (["MPL-2.0"], None, "copyleft"),
    ]


def test_license_digests_do_not_collide_and_catalog_can_be_overridden(spark):
    collisions_df = (
        build_license_digests(spark)
        .groupBy("digest")
        .agg(F.count_distinct("license").alias("n"))
        .filter("n > 1")
    )
    assert collisions_df.isEmpty()
    custom_licenses = [catalog.License("House", "reserved", texts=["For staff only."])]
    assert run_license_scan(spark, ["FOR STAFF ONLY"], licenses=custom_licenses) == [
        (["House"], "House", "reserved")
    ]


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = make_documents(spark, ["All rights reserved."] * 3, [1, 1, None])
    result_df = scan_licenses(
        with_conflicting_columns(docs, "digest", "license", "terms", "unit")
    )
    assert collect_sorted(result_df, "doc_id", "terms") == [
        (None, "reserved"),
        (1, "reserved"),
    ]
    assert run_license_scan(spark, []) == []


def test_query_detects_all_sample_notices_and_runs_in_jvm(spark, sample, sample_texts):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            [name for notice, name in notices.items() if notice in text.split("\n")],
        )
        for doc_id, text in sorted(sample_texts.items())
    ]
    result_df = queries.document_licenses(spark, sample)
    assert collect_sorted(result_df, "doc_id", "licenses") == expected
    assert_runs_in_jvm(result_df)
