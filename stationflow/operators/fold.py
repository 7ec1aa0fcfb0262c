"""Ordered fold per key with a caller's step function, in batch.

A fold visits a key's records in event order, threading an accumulator from an
initial value. Arbitrary Python steps cannot run as Spark expressions, so the
fold runs in ``mapInPandas``. Records are range-partitioned by key and event
order, so a partition holds runs of whole keys and a hot key spreads over
several partitions. Each run is folded from the initial value while batches
stream through, and the few partial results of a key are then merged in order
with the caller's ``combine``. ``init`` must be an identity of ``combine`` and
``combine`` must be associative; then the result equals one left-to-right fold
over all records.

The streaming form lives in ``stationflow.streaming.stateful``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

State = dict
Step = Callable[[State, dict], State]
Combine = Callable[[State, State], State]


def ship_by_value(*functions) -> None:
    """Send this package's functions to Python workers by value.

    Workers need not have the package installed: the fold functions, and a
    caller's step and combine when they come from this package, are pickled
    with their code instead of by module reference.
    """
    package = __name__.split(".")[0]
    for fn in functions:
        module = sys.modules.get(getattr(fn, "__module__", "") or "")
        if module is not None and module.__name__.split(".")[0] == package:
            cloudpickle.register_pickle_by_value(module)


def fold_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    init: State,
    step: Step,
    combine: Combine,
    state_schema: T.StructType,
) -> DataFrame:
    """One row per key: ``key`` plus the fields of ``state_schema`` after folding its records."""
    order, names = list(order), state_schema.fieldNames()
    key_field = T.StructField(key, df.schema[key].dataType)
    part_schema = T.StructType([key_field, T.StructField("_part", T.IntegerType()), *state_schema.fields])
    out_schema = T.StructType([key_field, *state_schema.fields])

    def runs(batches: Iterator[pd.DataFrame], advance: Step) -> Iterator[tuple]:
        """(key, state) of each run of equal keys, also across batches."""
        current, acc, started = None, dict(init), False
        for pdf in batches:
            for row in pdf.to_dict("records"):
                value = _plain(row[key])
                if started and value != current:
                    yield current, acc
                    acc = dict(init)
                current, started = value, True
                acc = advance(acc, row)
        if started:
            yield current, acc

    def frames(rows: Iterator[dict], schema: T.StructType) -> Iterator[pd.DataFrame]:
        rows = list(rows)
        yield pd.DataFrame({n: pd.Series([r[n] for r in rows], dtype=object) for n in schema.fieldNames()})

    def fold_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        yield from frames(({key: k, "_part": part, **{n: acc.get(n) for n in names}}
                           for k, acc in runs(batches, step)), part_schema)

    def merge_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        join = lambda acc, row: combine(acc, {n: _plain(row[n]) for n in names})
        yield from frames(({key: k, **{n: acc.get(n) for n in names}} for k, acc in runs(batches, join)), out_schema)

    ship_by_value(fold_by_key, step, combine)
    in_order = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    partial = in_order.mapInPandas(fold_runs, part_schema)
    return partial.repartition(key).sortWithinPartitions(key, "_part").mapInPandas(merge_runs, out_schema)


def _plain(value):
    """pandas missing values as None, numpy scalars as Python numbers."""
    if value is None:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value.item() if hasattr(value, "item") else value
