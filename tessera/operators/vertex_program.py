"""Vertex programs by supersteps (Pregel style) on DataFrames.

State is a vertex table ``id, <value columns>, active`` and a message table
``dst, msg``.  Each superstep:

1. an optional global aggregate is reduced over all vertices and handed to the
   step as a plain value (one scalar reaches the driver);
2. messages are combined per target (``combiner`` is an aggregate expression;
   without one they are gathered into a list, which grows with a vertex's
   in-degree - supply a combiner for popular targets);
3. every vertex - active or not - is left-joined with its combined messages
   (messages to unknown ids are dropped) and ``compute`` returns the new vertex
   table and the messages to send;
4. the loop stops once no vertex is active and no message was sent.  A program
   that has not ended after ``max_supersteps``, if given, is an error.

Each superstep's joined table is checkpointed to the shared folder; vertices and
messages both follow from it, so nothing is computed twice and plans stay small.
"""

from __future__ import annotations

from typing import Any, Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.iterate import checkpointed

Compute = Callable[[DataFrame, int, Any], "tuple[DataFrame, DataFrame]"]


def run(vertices: DataFrame, messages: DataFrame, compute: Compute, combiner: Callable[[Column], Column] | None = None,
        aggregator: Column | None = None, max_supersteps: int | None = None) -> tuple[DataFrame, int]:
    """Run supersteps from 0; returns the final vertex table and the superstep count."""
    step = 0
    while True:
        agg_value = vertices.agg(aggregator.alias("a")).head()["a"] if aggregator is not None else None
        msg_col = combiner(F.col("msg")) if combiner is not None else F.collect_list("msg")
        combined = messages.groupBy("dst").agg(msg_col.alias("msgs"))
        joined = checkpointed(vertices.join(combined, vertices["id"] == combined["dst"], "left").drop("dst"))
        vertices, messages = compute(joined, step, agg_value)
        step += 1
        if vertices.where(F.col("active")).isEmpty() and messages.isEmpty():
            return vertices, step
        if step == max_supersteps:
            raise RuntimeError(f"the vertex program has not ended after {step} supersteps")
