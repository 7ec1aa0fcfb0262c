"""Custom keyed state for streams: the ordered fold with a caller's step function.

``fold_by_key_stream`` keeps one accumulator per key in Spark's state store
(``applyInPandasWithState``). Each micro-batch brings a key's new records as
pandas chunks; they are put in event order and folded into the stored
accumulator, and the key's new value is emitted in ``update`` mode. The state
lives in the query's checkpoint, so a restart resumes from the last committed
accumulator.

Records are folded in micro-batch order and, within a micro-batch, in event
order; the result equals the batch fold when records arrive in event order.
Only one micro-batch's records of one key are in memory at a time, so the
trigger size (for example ``maxOffsetsPerTrigger``) bounds a hot key's chunk.
``fold_in_event_order`` instead waits for the watermark, so that late records
are folded where they belong.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupStateTimeout

from stationflow.operators.fold import State, Step, ship_by_value

ROWS_AT_ONCE = 1000


def fold_by_key_stream(
    stream: DataFrame,
    key: str,
    order: Sequence[str],
    init: State,
    step: Step,
    state_schema: T.StructType,
) -> DataFrame:
    """A streaming DataFrame of ``key`` plus the state fields, one row per key updated in a micro-batch."""
    order = list(order)
    names = state_schema.fieldNames()
    out_schema = T.StructType([T.StructField(key, stream.schema[key].dataType)] + list(state_schema.fields))

    def fold_chunks(group_key, chunks, state):
        acc = dict(zip(names, state.get)) if state.exists else dict(init)
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="mergesort")
        for row in rows.to_dict("records"):
            acc = step(acc, row)
        state.update(tuple(acc.get(n) for n in names))
        yield pd.DataFrame([{key: group_key[0], **{n: acc.get(n) for n in names}}])

    ship_by_value(fold_by_key_stream, step)
    return stream.groupBy(key).applyInPandasWithState(
        fold_chunks, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout)


class _FoldBehindWatermark(StatefulProcessor):
    """Keeps a key's records until the watermark has passed them, then folds them in event order."""

    def __init__(self, key: str, names: list[str], time: str, order: list[str], init: State, step: Step,
                 row_schema: T.StructType, state_schema: T.StructType):
        self.key, self.names, self.time, self.order, self.first, self.step = key, names, time, order, init, step
        self.row_schema, self.state_schema = row_schema, state_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.row_schema)
        self.folded = handle.getValueState("folded", self.state_schema)

    def _wait(self, rows: Iterator[tuple]) -> None:
        """Store rows piece by piece and ask to be woken when the watermark passes the earliest."""
        at, earliest = self.row_schema.names.index(self.time), None
        for piece in iter(lambda: list(islice(rows, ROWS_AT_ONCE)), []):
            self.waiting.appendList(piece)
            first = min(row[at] for row in piece)
            earliest = first if earliest is None else min(first, earliest)
        if earliest is not None:
            self.handle.registerTimer(int(earliest.timestamp() * 1000))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        self._wait(tuple(row) for row in rows)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs()
        columns = self.row_schema.names
        at, by = columns.index(self.time), [columns.index(c) for c in self.order]
        due, later = [], []
        for row in self.waiting.get():
            (due if row[at].timestamp() * 1000 <= passed else later).append(tuple(row))
        if not due:
            return
        state = dict(zip(self.names, self.folded.get())) if self.folded.exists() else dict(self.first)
        for row in sorted(due, key=lambda row: [row[i] for i in by]):
            state = self.step(state, dict(zip(columns, row)))
        self.folded.update(tuple(state.get(n) for n in self.names))
        self.waiting.clear()
        self._wait(iter(later))
        yield Row(**{self.key: key[0]}, **{n: state.get(n) for n in self.names})

    def close(self) -> None:
        pass


def fold_in_event_order(stream: DataFrame, key: str, time: str, delay: str, order: Sequence[str], init: State, step: Step,
                        state_schema: T.StructType) -> DataFrame:
    """Like ``fold_by_key_stream``, but late records take their place in event order.

    Records wait in the state store until the watermark, ``delay`` behind the
    latest ``time``, has passed them; those later than that are dropped. What
    was folded therefore equals the batch fold over the same records, however
    they were spread over micro-batches. Rows reach the state one by one: a busy
    key needs memory only for its records that become due at once.
    """
    out_schema = T.StructType([T.StructField(key, stream.schema[key].dataType), *state_schema.fields])
    processor = _FoldBehindWatermark(key, state_schema.fieldNames(), time, list(order), dict(init), step, stream.schema, state_schema)
    ship_by_value(fold_in_event_order, step)
    return stream.withWatermark(time, delay).groupBy(key).transformWithState(processor, out_schema, "Update", "EventTime")
