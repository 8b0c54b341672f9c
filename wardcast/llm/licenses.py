"""Licence detection by matching digests of canonicalized text. Runs entirely in the JVM.

Licence files are matched on their full text. Most documents contain only a header or a one-line notice, so each
paragraph and line is looked up in the same way. A segment must match in full: text with one changed word, or a
sentence that merely mentions a licence, does not match.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.expressions import let, sanitize_text
from wardcast.llm.license_catalog import LICENSES, TERMS, License

MAX_TEXT_VARIANTS = 100_000

# Maps spelling variants in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
}

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n]{0,40}"
# Matches a copyright line and any trailing "all rights reserved", which in that position does not indicate a licence.
_COPYRIGHT_MARK_PATTERN = r"copyright:? *(?:\(c\)|[©<\[{]|[0-9]{4})|\(c\) *[0-9]{4}|©"
_COPYRIGHT_LINE_PATTERN = rf"(?:{_COPYRIGHT_MARK_PATTERN}).*(?:(?:\n{_LINE_PREFIX_PATTERN}){{1,2}}all rights reserved)?"
_LIST_NUMBER_PATTERN = r"(?:[0-9]{1,2}[.)]|[a-z]\)) +(?=\p{L})"
# Matches copyright holder names in canonicalized short licences. All licences that name a holder contain the disclaimer.
_DISCLAIMER = "innoeventshall"
_HOLDER_PATTERN = rf"(neitherthenameof|softwareisprovidedby|{_DISCLAIMER}).{{1,100}}?(maybeusedto|asisand|beliable)"


def scan_licenses(
    documents: DataFrame, licenses: Sequence[License] = LICENSES
) -> DataFrame:
    """Return one row per `doc_id` with the sorted ids of its `licenses`, its `text_license` and the strictest `terms`.

    `text_license` is set if the full text matches a single licence or notice. Documents with no match, including null
    or empty ones, get an empty list and nulls. Rows with the same id are aggregated together, as are rows with null ids.

    Only the catalogue is broadcast, and only ids and matches are shuffled.
    """

    def split_segments(canonical: Column) -> Column:
        return F.concat(
            F.array(canonical), F.split(canonical, "\n\n"), F.split(canonical, "\n")
        )

    exploded = documents.select(
        "doc_id",
        F.posexplode(let(canonicalize_text("text"), split_segments)).alias(
            "place", "unit"
        ),
    )
    digests = exploded.select(
        "doc_id",
        (F.col("place") == 0).alias("is_entire"),
        _digest("unit").alias("digest"),
    )
    license_digests = F.broadcast(
        build_license_digests(documents.sparkSession, licenses)
    )
    matches = digests.join(license_digests, "digest", "left").filter(
        F.col("is_entire") | F.col("license").isNotNull()
    )
    return matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.min(F.when(F.col("is_entire"), F.col("license"))).alias("text_license"),
        F.get(F.lit(list(TERMS)), F.max("strictness")).alias("terms"),
    )


def canonicalize_text(text: Column | str) -> Column:
    """Normalize case and spelling, strip copyright lines and list numbers, and keep only letters, digits and newlines."""
    lowered = F.lower(sanitize_text(text))
    cleaned = F.regexp_replace(
        lowered,
        rf"(?md)^{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "",
    )
    for spelling, canonical in EQUIVALENT_SPELLINGS.items():
        cleaned = F.replace(cleaned, F.lit(spelling), F.lit(canonical))
    return F.regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", "")


def text_digest(text: Column | str) -> Column:
    """Return the lookup digest of a full text. Use it to add a licence to the catalogue without including its text."""
    return _digest(canonicalize_text(text))


def build_license_digests(
    spark: SparkSession, licenses: Sequence[License] = LICENSES
) -> DataFrame:
    """Return one row (digest, license, strictness) per text variant. Raise if there are over `MAX_TEXT_VARIANTS`."""
    entries = [
        {field_name: value, "license": entry.id, "strictness": TERMS.index(entry.terms)}
        for entry in licenses
        for field_name, values in (
            ("text", entry.wordings()),
            ("digest", entry.digests),
        )
        for value in values
    ]
    if len(entries) > MAX_TEXT_VARIANTS:
        raise ValueError(f"{len(entries)} wordings are too many to broadcast")
    schema = (
        "array<struct<text: string, digest: string, license: string, strictness: int>>"
    )
    variants = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(entries)), schema))
    )
    return variants.select(
        F.coalesce("digest", text_digest("text")).alias("digest"),
        "license",
        "strictness",
    )


def _digest(canonical: Column | str) -> Column:
    """Hash canonical text without newlines or copyright holder names, so neither wrapping nor holder affects matching."""
    unwrapped = F.replace(canonical, F.lit("\n"), F.lit(""))
    without_holder = F.when(
        unwrapped.contains(_DISCLAIMER),
        F.regexp_replace(unwrapped, _HOLDER_PATTERN, "$1$2"),
    ).otherwise(unwrapped)
    return F.sha2(without_holder, 256)
