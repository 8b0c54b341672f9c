"""Entry points for running every report and job on an export. Each takes `(spark, folder)` and returns a DataFrame.

Jobs write to a new sandbox warehouse and return the data read back from it, so the export is never modified.

Where a result can be expressed in SQL, a constant named after the function holds a simple DuckDB reference query
over views named after the exported tables. The tests compare the two results.
"""

from datetime import UTC, datetime

# Default as-of timestamp of an export, used unless a query overrides it.
AS_OF = datetime(2026, 1, 15, 6, 25, tzinfo=UTC)

AS_OF_SQL = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"
RUN_DATE_SQL = f"DATE '{AS_OF.date()}'"


def utc_date_sql(timestamp: str) -> str:
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"
