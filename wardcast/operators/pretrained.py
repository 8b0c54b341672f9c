"""Zero-shot forecasting with a pretrained network, so a new ward or pollutant has a forecast on its first day.

The network is a multilayer perceptron with ReLU activations, loaded from a table of weights. It takes a series' most
recent calendar days, oldest first and standardised by their own mean and standard deviation, and predicts the
following days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.states import last_values
from wardcast.operators.series import (
    WARD_KEYS,
    collect_sorted_by_date,
    aggregate_per_series,
)

# Limit the network size, because the weights are serialised with every task.
MAX_WEIGHTS = 1_000_000

# One matrix per layer, with a column per unit. The first row holds the biases.
Network = Sequence[np.ndarray]


def load_network(weights: DataFrame) -> Network:
    """Build a network from (layer_no, unit_no, input_no, weight) rows. Units are 1-based, and input 0 is the bias."""
    table = (
        weights.select("layer_no", "unit_no", "input_no", "weight")
        .distinct()
        .limit(MAX_WEIGHTS + 1)
        .toArrow()
    )
    if not 0 < len(table) <= MAX_WEIGHTS:
        raise ValueError(f"A network needs between 1 and {MAX_WEIGHTS} weights")
    by_layer = table.to_pandas().groupby("layer_no")
    layers = [
        layer.pivot(index="input_no", columns="unit_no", values="weight").to_numpy()
        for _, layer in by_layer
    ]
    shapes_match = all(
        layer.shape[1] + 1 == len(next_layer) for layer, next_layer in pairwise(layers)
    )
    if not shapes_match or not all(np.isfinite(layer).all() for layer in layers):
        raise ValueError("Some weights of the network are missing")
    return layers


def forecast_zero_shot(
    series: DataFrame, network: Network, start: date, keys: Sequence[str] = WARD_KEYS
) -> DataFrame:
    """Forecast each series from `start`, one day per network output. `yhat` is null if the series has no earlier value.

    Missing days are imputed with the mean. For a series that has stopped reporting, the context window shifts back by
    whole horizons until it ends near the last value; with a one-week horizon, this preserves weekday alignment.
    """

    def predict(ages: pa.Array, values: pa.Array) -> pa.Array:
        return _predict(network, ages, values)

    context_len = len(network[0]) - 1
    horizon = network[-1].shape[1]
    is_observed = F.isnotnull("y") & (F.col("ds") < start)
    recent = aggregate_per_series(
        series,
        keys,
        last_values(collect_sorted_by_date("y", where=is_observed), context_len).alias(
            "recent"
        ),
    )
    ages = F.transform("recent.ds", lambda day: F.datediff(F.lit(start), day))
    yhat = F.arrow_udf(predict, "array<double>")(ages, "recent.y")
    steps = recent.select(*keys, yhat.alias("yhat")).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    ds = F.date_add(F.lit(start), F.col("step") - 1)
    return steps.select(
        *keys, "step", ds.alias("ds"), F.element_at("yhat", F.col("step")).alias("yhat")
    )


def _predict(
    network: Network, ages: pa.ListArray, values: pa.ListArray
) -> pa.ListArray:
    context_len = len(network[0]) - 1
    horizon = network[-1].shape[1]
    lengths = ages.value_lengths().to_numpy()
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    flat_ages = ages.flatten().to_numpy()
    last_value_ages = flat_ages[(np.cumsum(lengths) - 1)[row_idx]]
    col_idx = context_len - flat_ages + (last_value_ages - 1) // horizon * horizon
    window = np.ma.array(np.zeros((len(lengths), context_len)), mask=True)
    window[row_idx[col_idx >= 0], col_idx[col_idx >= 0]] = values.flatten().to_numpy()[
        col_idx >= 0
    ]

    with np.errstate(all="ignore"):
        mean = window.mean(axis=1, keepdims=True)
        std = window.std(axis=1, keepdims=True)
        activations = ((window - mean) / std).filled(0)
        for layer in network[:-1]:
            activations = np.maximum(activations @ layer[1:] + layer[0], 0)
        yhat = (
            mean.filled(np.nan)
            + std.filled(0) * (activations @ network[-1][1:] + network[-1][0])
        ).ravel()
    return pa.ListArray.from_arrays(
        range(0, len(yhat) + 1, horizon), pa.array(yhat, mask=~np.isfinite(yhat))
    )
