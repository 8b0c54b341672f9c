"""Corpus-wide passage deduplication using sliding windows of consecutive lines. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.expressions import let, hash128
from wardcast.operators.skew import lookup_join
from wardcast.session import materialize_to_parquet

WINDOW_LINES = 3
_WHITESPACE = " \t\r\f\v"


def remove_repeated_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove every line of `text` that falls in a duplicate window, and add `n_lines` and `n_removed_lines`.

    A window is `window_lines` consecutive non-blank lines, each compared after trimming whitespace. Every occurrence
    after the first, ordered by id and then line number, is a duplicate, including repeats within a document. Blank
    lines are removed only from inside a duplicate window. Documents shorter than one window are unchanged.

    Every row is returned, even if all its lines are removed; null text stays null and counts as zero lines. Null ids
    sort last, and a hash of the text breaks ties between equal ids. Rows with the same id and text are treated as one
    document and get the same result.

    Only hashes are shuffled to find duplicates. The text is shuffled at most once, to join with the spans to remove.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    document_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    keyed = documents.select(document_key.alias("document"), F.struct("*").alias("row"))
    lines = F.split("row.text", "\n")

    # `opens` flags one entry per row, even if it has no windows, so hot keys can be detected without reading the text.
    exploded = keyed.select(
        "document",
        F.posexplode_outer(_hash_windows(lines, window_lines)).alias("place", "found"),
    )
    entries = materialize_to_parquet(
        exploded.select(
            "document", "found.*", (F.zeroifnull("place") == 0).alias("opens")
        ),
        "line-windows",
    )
    duplicates = _find_duplicate_windows(
        entries.filter(F.isnotnull("window")).drop("opens")
    )
    duplicate_spans = duplicates.groupBy("document").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    joined = lookup_join(
        keyed, duplicate_spans, ["document"], "left", source=entries.filter("opens")
    )
    joined = joined.select("row", "spans", lines.alias("lines"))
    deduplicated = joined.withColumn(
        "left",
        F.when(
            F.col("spans").isNotNull(),
            _lines_outside_spans(F.col("lines"), F.col("spans")),
        ),
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce(F.array_join("left", "\n"), "row.text"))
        .withField(
            "n_lines",
            F.when(F.col("row.text") != "", F.size("lines")).otherwise(0).cast("long"),
        )
        .withField(
            "n_removed_lines",
            F.coalesce(F.array_size("lines") - F.array_size("left"), F.lit(0)).cast(
                "long"
            ),
        )
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _hash_windows(lines: Column, window_lines: int) -> Column:
    """Return each window's hash and line span (zero-based, end-exclusive)."""

    def hash_line(line: Column, index: Column) -> Column:
        return F.when(
            line != "", F.struct(index.alias("place"), F.xxhash64(line).alias("digest"))
        )

    def build_windows(non_blank_lines: Column) -> Column:
        def build_window(first_line: Column, i: Column) -> Column:
            members = [
                F.get(non_blank_lines, i + offset) for offset in range(window_lines)
            ]
            span = F.struct(
                first_line.place.alias("start"), (members[-1].place + 1).alias("end")
            )
            return F.struct(
                hash128(*[line.digest for line in members]).alias("window"),
                span.alias("span"),
            )

        return F.filter(
            F.transform(non_blank_lines, build_window),
            lambda window: window.span.end.isNotNull(),
        )

    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(_WHITESPACE)))
    return let(
        F.filter(F.transform(trimmed, hash_line), lambda line: line.isNotNull()),
        build_windows,
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of each window except the first.

    Map-side aggregation and a salted join handle skew, such as a window that appears in a third of all documents.
    """
    occurrence = F.struct("document", "span")
    first_occurrences = windows.groupBy("window").agg(
        F.min(occurrence).alias("first"), F.count("*").alias("n")
    )
    repeated = first_occurrences.filter(F.col("n") > 1).drop("n")
    return lookup_join(windows, repeated, ["window"]).filter(
        occurrence != F.col("first")
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by the sorted `spans`. Overlapping or adjacent spans are effectively merged."""
    starts = F.concat(F.array(F.lit(0)), spans.end)
    ends = F.concat(spans.start, F.array(F.size(lines)))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.slice(lines, start + 1, F.greatest(end - start, F.lit(0))),
    )
    return F.flatten(gaps)
