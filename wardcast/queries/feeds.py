"""Queries that clean the three feeds, check data quality and inspect pending files in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import feed_files, profiling
from wardcast.operators.quality import drop_failures
from wardcast.plans import ingest
from wardcast.queries import utc_date_sql
from wardcast.sources import tables
from wardcast.sources.export import Export
from wardcast.sources.feeds import (
    EXPECTED_COLUMNS,
    FEEDS,
    READINGS,
    update_feed_schemas,
)


def _number_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END"""


def parsed_readings_sql(raw_table: str) -> str:
    return rf"""
    SELECT line_id, source_file, landed_at, nullif(ward_id, '') AS ward_id, nullif(ward_name, '') AS ward_name,
        CASE WHEN regexp_matches(reading_date, '^ *\d{{4}}-\d\d-\d\d([ T]|$)') AND ltrim(reading_date) NOT LIKE '0000%'
            THEN TRY_CAST(left(ltrim(reading_date), 10) AS DATE) END AS reading_date,
        {_number_sql("pm25_ugm3")} AS pm25, {_number_sql("no2_ugm3")} AS no2, {_number_sql("o3_ugm3")} AS o3
    FROM {raw_table}"""


PARSED_READINGS_SQL = parsed_readings_sql("raw_readings")


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse readings and deduplicate by ward and date, keeping the first valid row to land."""
    return Export(spark, folder).readings().drop("source_file", "ingested_at")


CLEAN_READINGS_SQL = f"""
SELECT ward_id, reading_date, ward_name, pm25, no2, o3, landed_at
FROM ({PARSED_READINGS_SQL})
WHERE ward_id IS NOT NULL AND reading_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ward_id, reading_date ORDER BY landed_at, line_id) = 1"""


def clean_residents(spark: SparkSession, folder: str) -> DataFrame:
    """Return all resident rows that have a resident ID, without normalising contact details."""
    return Export(spark, folder).residents()


CLEAN_RESIDENTS_SQL = """
SELECT line_id, resident_id, nullif(ward_id, '') AS ward_id, nullif(phone_e164, '') AS phone_e164,
    nullif(preferred_language, '') AS preferred_language, landed_at
FROM raw_residents
WHERE resident_id <> ''"""


def clean_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all parsed subscription rows that have both a resident ID and a ward ID."""
    return Export(spark, folder).subscriptions()


CLEAN_SUBSCRIPTIONS_SQL = r"""
SELECT line_id, nullif(subscription_id, '') AS subscription_id, resident_id, ward_id,
    nullif(opt_in_status, '') AS opt_in_status,
    CASE WHEN regexp_full_match(daqi_threshold, ' *[+-]?\d+ *') THEN TRY_CAST(daqi_threshold AS INT) END
        AS daqi_threshold,
    CASE WHEN regexp_full_match(opt_in_at, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
        AND ltrim(opt_in_at) NOT LIKE '0000%'
        THEN timezone('UTC', TRY_CAST(trim(opt_in_at) AS TIMESTAMP)) END AS opt_in_at,
    landed_at
FROM raw_subscriptions
WHERE resident_id <> '' AND ward_id <> ''"""


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that fail each of the seven data-quality rules."""
    export = Export(spark, folder)
    return ingest.quality_report({feed: export.raw(feed) for feed in FEEDS})


QUALITY_REPORT_SQL = f"""
WITH readings AS (
    FROM ({PARSED_READINGS_SQL})
    QUALIFY row_number() OVER (PARTITION BY ward_id, reading_date ORDER BY landed_at, line_id) = 1
)
SELECT 'valid_ward' AS rule, 'readings' AS feed, 'drop' AS action, count(*) AS n_checked,
    count(*) - count(ward_id) AS n_failed FROM readings
UNION ALL SELECT 'valid_date', 'readings', 'drop', count(*), count(*) - count(reading_date) FROM readings
UNION ALL SELECT 'plausible_pm25', 'readings', 'warn', count(*),
    count(*) - count(*) FILTER (pm25 BETWEEN 0 AND 500) FROM readings
UNION ALL SELECT 'plausible_no2', 'readings', 'warn', count(*),
    count(*) - count(*) FILTER (no2 BETWEEN 0 AND 500) FROM readings
UNION ALL SELECT 'valid_resident', 'residents', 'drop', count(*),
    count(*) - count(*) FILTER (resident_id <> '') FROM raw_residents
UNION ALL SELECT 'valid_link', 'subscriptions', 'drop', count(*),
    count(*) - count(*) FILTER (resident_id <> '' AND ward_id <> '') FROM raw_subscriptions
UNION ALL SELECT 'known_status', 'subscriptions', 'warn', count(*),
    count(*) - count(*) FILTER (opt_in_status IN ('ACTIVE', 'PAUSED', 'REVOKED')) FROM raw_subscriptions"""


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows that fail a drop rule and return each with the failed rule and source file."""
    export = Export(spark, folder)
    return ingest.quarantine_rejects(
        export.sandbox(), {feed: export.raw(feed) for feed in FEEDS}
    ).drop("raw_fields")


REJECTED_ROWS_SQL = f"""
WITH readings AS ({PARSED_READINGS_SQL})
SELECT 'readings' AS feed, line_id, 'valid_ward' AS rule, source_file, landed_at FROM readings WHERE ward_id IS NULL
UNION ALL SELECT 'readings', line_id, 'valid_date', source_file, landed_at FROM readings WHERE reading_date IS NULL
UNION ALL SELECT 'residents', line_id, 'valid_resident', source_file, landed_at FROM raw_residents
    WHERE coalesce(resident_id, '') = ''
UNION ALL SELECT 'subscriptions', line_id, 'valid_link', source_file, landed_at FROM raw_subscriptions
    WHERE coalesce(resident_id, '') = '' OR coalesce(ward_id, '') = ''"""


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Count sensor files, rows and late-arriving rows per calendar day, including days with no upload."""
    return profiling.late_uploads(READINGS.parse(Export(spark, folder).raw(READINGS)))


LATE_UPLOADS_SQL = f"""
WITH lines AS (SELECT *, {utc_date_sql("landed_at")} AS landing_day FROM ({PARSED_READINGS_SQL})),
calendar AS (
    SELECT CAST(unnest(generate_series(min(landing_day), max(landing_day), INTERVAL 1 DAY)) AS DATE) AS landing_day
    FROM lines
)
SELECT landing_day, count(DISTINCT source_file) AS n_files, count(line_id) AS n_lines,
    count(*) FILTER (landing_day - reading_date > 1) AS n_late,
    CAST(max(landing_day - reading_date) AS INT) AS max_delay_days
FROM calendar LEFT JOIN lines USING (landing_day)
GROUP BY landing_day"""


def discarded_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrected sensor values dropped by deduplication, alongside the retained values."""
    parsed_df = READINGS.parse(Export(spark, folder).raw(READINGS))
    return profiling.discarded_corrections(drop_failures(parsed_df, READINGS.rules))


DISCARDED_CORRECTIONS_SQL = f"""
FROM (
    SELECT line.line_id, unnest(['pm25', 'no2', 'o3']) AS pollutant, ward_id, reading_date,
        unnest([kept.pm25, kept.no2, kept.o3]) AS kept_value,
        unnest([line.pm25, line.no2, line.o3]) AS offered_value, line.landed_at
    FROM ({PARSED_READINGS_SQL}) line JOIN ({CLEAN_READINGS_SQL}) kept USING (ward_id, reading_date)
)
WHERE kept_value IS DISTINCT FROM offered_value"""


# One row per non-empty line of each pending file that belongs to a feed. Line 1 is the header.
INBOX_LINES_SQL = r"""
WITH files AS (
    SELECT file_name, landed_at, regexp_extract(file_name, '^(air_quality_readings|residents|subscriptions)') AS feed,
        list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM inbox_files
    WHERE suffix(file_name, '.csv')
),
lines AS (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
SELECT file_name, landed_at, feed, line_no, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
FROM lines
WHERE feed <> ''"""


def capture_feed_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each feed's schema from the headers of pending files and store it."""
    export = Export(spark, folder)
    warehouse = export.sandbox()
    headers = feed_files.headers_of_files(export.inbox_files(), list(EXPECTED_COLUMNS))
    update_feed_schemas(warehouse, headers)
    return (
        warehouse.read(tables.FEED_COLUMNS)
        .join(feed_files.column_sightings(headers), ["feed", "column_name"])
        .select("feed", "column_name", "data_type", "ordinal", "n_files", "first_file")
    )


CAPTURE_FEED_SCHEMAS_SQL = f"""
WITH names AS (
    SELECT feed, file_name, landed_at, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
    FROM ({INBOX_LINES_SQL})
    WHERE line_no = 1
),
firsts AS (
    SELECT *, count(DISTINCT file_name) OVER (PARTITION BY feed, column_name) AS n_files
    FROM names
    WHERE column_name <> ''
    QUALIFY row_number() OVER (PARTITION BY feed, column_name ORDER BY landed_at, file_name, place) = 1
)
SELECT feed, column_name, 'string' AS data_type,
    CAST(row_number() OVER (PARTITION BY feed ORDER BY landed_at, file_name, place) AS INT) AS ordinal,
    n_files, file_name AS first_file
FROM firsts"""


def validate_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each pending file against its feed's expected columns to diagnose potential data loss on load."""
    return feed_files.validate_files(
        Export(spark, folder).inbox_files(), EXPECTED_COLUMNS
    )


VALIDATE_FEED_FILES_SQL = f"""
WITH lines AS ({INBOX_LINES_SQL}),
feeds (feed, expected) AS (VALUES {", ".join(str((feed, list(columns))) for feed, columns in EXPECTED_COLUMNS.items())}),
files AS (
    SELECT file.file_name, feeds.feed, expected, coalesce(head.fields, []) AS header
    FROM inbox_files file
    JOIN feeds ON prefix(file.file_name, feeds.feed) AND suffix(file.file_name, '.csv')
    LEFT JOIN lines head ON head.file_name = file.file_name AND head.line_no = 1
),
findings AS (
    SELECT file_name, feed,
        (SELECT count(*) FROM lines WHERE lines.file_name = files.file_name AND line_no > 1) AS n_rows,
        (SELECT count(*) FROM lines WHERE lines.file_name = files.file_name AND len(fields) <> len(header)) AS n_ragged,
        list_sort(list_filter(expected, lambda name: name NOT IN header)) AS missing_columns,
        list_sort(list_distinct(list_filter(header, lambda name: name <> '' AND name NOT IN expected))) AS extra_columns
    FROM files
)
SELECT file_name, findings.* EXCLUDE (file_name) FROM inbox_files LEFT JOIN findings USING (file_name)"""
