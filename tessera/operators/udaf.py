"""User-defined mergeable aggregates, run in two phases.

An aggregate supplies three functions:

* ``partial(frame) -> state``: the state of one key's rows from one batch (pandas);
* ``merge(states) -> state``: combine states of the same key (it may change the first);
* ``finish(state) -> dict``: the output columns of a key.

Phase one keeps one state per key and partition (a map-side combine) and hands its
states on whenever it holds ``MAX_STATES`` of them.  Phase two shuffles the states by
key, sorts them, and merges each key's states as they come by, so a task holds one key
at a time.  Whole-number columns are nullable integers in ``frame``: a null among them
leaves the other values exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: States or finished keys that a task gathers before it hands them on.
MAX_STATES = 10_000

_INTEGERS = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}


@dataclass(frozen=True)
class MergeableAggregate:
    partial: Callable[[pd.DataFrame], Any]
    merge: Callable[[list], Any]
    finish: Callable[[Any], dict]
    output_schema: str  # DDL of the finished columns (without the keys)


def aggregate(df: DataFrame, keys: list[str], values: list[str], agg: MergeableAggregate) -> DataFrame:
    """Group ``df`` by ``keys`` and apply ``agg`` to the ``values`` columns."""
    key_fields = [df.schema[k] for k in keys]
    state_schema = T.StructType([*key_fields, T.StructField("_state", T.BinaryType())])
    out_schema = T.StructType([*key_fields, *T.StructType.fromDDL(agg.output_schema)])
    state_types, out_types = to_arrow_schema(state_schema), to_arrow_schema(out_schema)

    def partial_phase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict = {}
        for batch in batches:
            for key, group in batch.to_pandas(types_mapper=_INTEGERS.get).groupby(keys, dropna=False, sort=False):
                key = tuple(None if pd.isna(k) else k for k in key)
                state = agg.partial(group)
                states[key] = agg.merge([states[key], state]) if key in states else state
            if len(states) >= MAX_STATES:
                yield _batch(((*k, pickle.dumps(s)) for k, s in states.items()), state_types)
                states = {}
        yield _batch(((*k, pickle.dumps(s)) for k, s in states.items()), state_types)

    def merge_phase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        finished = []
        for key, same in groupby(rows, key=lambda row: row[:-1]):
            state = reduce(lambda x, y: agg.merge([x, y]), (pickle.loads(row[-1]) for row in same))
            done = agg.finish(state)
            finished.append((*key, *(done[name] for name in out_types.names[len(keys):])))
            if len(finished) >= MAX_STATES:
                yield _batch(finished, out_types)
                finished = []
        yield _batch(finished, out_types)

    partials = df.select(*keys, *values).mapInArrow(partial_phase, state_schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge_phase, out_schema)


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _set_partial(column: str):
    def partial(frame: pd.DataFrame):
        return ({v for v in frame[column].tolist() if v is not pd.NA}, len(frame))
    return partial


def _set_merge(states: list):
    (out, n), *others = states
    for s, c in others:
        out |= s
        n += c
    return (out, n)


def distinct_set_with_count(column: str, set_name: str, count_name: str) -> MergeableAggregate:
    """Sorted distinct non-null integer values of ``column`` and the row count."""
    return MergeableAggregate(
        partial=_set_partial(column),
        merge=_set_merge,
        finish=lambda s: {set_name: sorted(s[0]), count_name: s[1]},
        output_schema=f"{set_name} array<bigint>, {count_name} bigint",
    )
