"""Fit model families to many series on the executors, isolating failures per row.

The input has one row per series, with its `history` and the number of forecast steps as `horizon`. Each series is
transferred to Python once, as Arrow arrays, regardless of how many families are fitted to it.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from wardcast.functions.states import (
    MODEL_STATE_SCHEMA,
    last_values,
    model_state,
    repeat_cyclically,
)
from wardcast.models import BASELINE, History, Roster, Routine
from wardcast.models.base import DAYS_PER_WEEK, PreparedSeries, BatchFitter

MAX_ERROR_LENGTH = 500
# Maximum number of series a task fits at a time, to bound memory usage.
_MAX_SERIES_PER_BATCH = 2048
_FIT_SCHEMA = f"model string, yhat array<double>, model_state {MODEL_STATE_SCHEMA}, model_details string, error string"


def baseline_forecast(values: Column, horizon: Column) -> Column:
    """Return the seasonal naive forecast, which repeats the last seven values by position, including nulls."""
    return repeat_cyclically(last_values(values, DAYS_PER_WEEK), horizon)


def fit_all_families(series: DataFrame, families: Roster) -> DataFrame:
    """Return one row per series and family, with `model`, `yhat`, `model_state`, `model_details` and `error`."""
    routines, fit_arrays = _get_routines(families), []
    df = series.withColumn("tail", last_values(F.col("history.y"), DAYS_PER_WEEK))
    if routines:
        df = _run_routines(df, routines, F.lit(list(routines)))
        fit_arrays.append(F.col("fits"))
    if BASELINE in families:
        yhat = baseline_forecast(F.col("tail"), F.col("horizon"))
        null_col = F.lit(None)
        baseline_fit = F.struct(
            F.lit(BASELINE), yhat, model_state(tail=F.col("tail")), null_col, null_col
        )
        fit_arrays.append(F.array(baseline_fit.cast(StructType.fromDDL(_FIT_SCHEMA))))
    return df.select(*series.drop("history").columns, F.inline(F.concat(*fit_arrays)))


def fit_selected_family(
    series: DataFrame, families: Roster, selected_family: Column
) -> DataFrame:
    """Return one row per series, with the `model` and `yhat` of its `selected_family`.

    Falls back to the baseline if the selected family is null, is not in `families` or fails to fit.
    """
    df = series.withColumn("tail", last_values(F.col("history.y"), DAYS_PER_WEEK))
    model = F.lit(BASELINE)
    yhat = baseline_forecast(F.col("tail"), F.col("horizon"))
    if routines := _get_routines(families):
        df = _run_routines(
            df,
            routines,
            F.array_intersect(F.array(selected_family), F.lit(list(routines))),
        )
        fit = F.get("fits", 0)
        model = F.when(fit["yhat"].isNotNull(), fit["model"]).otherwise(model)
        yhat = F.coalesce(fit["yhat"], yhat)
    return df.select(
        *series.drop("history").columns, model.alias("model"), yhat.alias("yhat")
    )


def _get_routines(families: Roster) -> dict[str, Routine]:
    routines = {name: routine for name, routine in families.items() if name != BASELINE}
    if not families or not all(map(callable, routines.values())):
        raise ValueError(
            "A roster needs at least one family, and a fitting routine for each but the baseline"
        )
    return routines


def _run_routines(
    series: DataFrame, routines: Mapping[str, Routine], family_names: Column
) -> DataFrame:
    """Replace `history` with `fits`, an array with one struct per family in the row's `family_names`."""
    fits_type = ArrayType(StructType.fromDDL(_FIT_SCHEMA))
    base_schema = series.drop("history").schema
    inputs = series.select(
        *base_schema.names,
        F.col("history.ds").alias("_days"),
        F.col("history.y").alias("_values"),
        family_names.alias("_wanted"),
    )
    return inputs.mapInArrow(
        partial(_fit_batches, routines, to_arrow_type(fits_type)),
        StructType([*base_schema, StructField("fits", fits_type)]),
    )


def _fit_batches(
    routines: Mapping[str, Routine],
    fits_type: pa.ListType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for offset in range(0, len(input_batch), _MAX_SERIES_PER_BATCH):
            batch = input_batch.slice(offset, _MAX_SERIES_PER_BATCH)
            with np.errstate(all="ignore"):
                fits = pa.array(
                    _fit_rows(routines, batch, fits_type.value_type), fits_type
                )
            yield batch.drop_columns(["_days", "_values", "_wanted"]).append_column(
                "fits", fits
            )


def _fit_rows(
    routines: Mapping[str, Routine], batch: pa.RecordBatch, fit_type: pa.StructType
) -> list[list[pa.StructScalar]]:
    fits = {}
    fit_groups = defaultdict(dict)
    families_by_row = batch["_wanted"].to_pylist()
    for row, (days, values, horizon) in enumerate(
        zip(batch["_days"], batch["_values"], batch["horizon"].to_pylist())
    ):
        history = History(
            days.values.cast(pa.int32()).to_numpy(),
            values.values.to_numpy(zero_copy_only=False),
        )
        history.values.flags.writeable = False
        for family in families_by_row[row]:
            result = _call_or_error(_fit_or_prepare, routines[family], history, horizon)
            if isinstance(result, PreparedSeries):
                fit_groups[family, result.kind][row] = result
            else:
                fits[row, family] = _build_fit_record(family, result, horizon, fit_type)
    for (family, _), group in fit_groups.items():
        for row, result in zip(
            group, _fit_stack(routines[family], list(group.values())), strict=True
        ):
            fits[row, family] = _build_fit_record(
                family, result, group[row].horizon, fit_type
            )
    return [
        [fits[row, family] for family in families]
        for row, families in enumerate(families_by_row)
    ]


def _call_or_error(func: Callable, *args: object) -> object:
    """Call `func` and return its result, or the exception it raises."""
    try:
        return func(*args)
    except Exception as error:
        return error


def _fit_or_prepare(routine: Routine, history: History, horizon: int) -> object:
    """Fit the series, or only prepare it if the routine supports batch fitting."""
    if horizon < 1:
        raise ValueError("there is no day to forecast")
    return (routine.prepare if isinstance(routine, BatchFitter) else routine)(
        history.require(1), horizon
    )


def _fit_stack(routine: BatchFitter, batch: Sequence[PreparedSeries]) -> list:
    """Return a fit or an exception per series, recursively bisecting a failed batch to isolate the failing series."""
    results = _call_or_error(routine.fit_stack, batch)
    mid = len(batch) // 2
    if not isinstance(results, Exception):
        return results
    return (
        _fit_stack(routine, batch[:mid]) + _fit_stack(routine, batch[mid:])
        if mid
        else [results]
    )


def _build_fit_record(
    family: str, result: object, horizon: int, fit_type: pa.StructType
) -> pa.StructScalar:
    try:
        if isinstance(result, Exception):
            raise result
        yhat = np.asarray(getattr(result, "yhat", result), dtype=float)
        if yhat.shape != (horizon,) or not np.isfinite(yhat).all():
            raise ValueError(f"the routine didn't return {horizon} finite values")
        state = getattr(result, "state", None)
        details = getattr(result, "details", None)
        fit = {
            "yhat": yhat,
            "model_state": state,
            "model_details": json.dumps(details) if details else None,
        }
        return pa.scalar({"model": family, **fit}, fit_type)
    except Exception as error:
        message = f"{type(error).__name__}: {error}".encode(errors="replace").decode()
        return pa.scalar(
            {"model": family, "error": message[:MAX_ERROR_LENGTH]}, fit_type
        )
