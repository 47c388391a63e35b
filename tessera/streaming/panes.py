"""Sliding windows whose panes are merged in a tree.

The stream is cut into panes as long as the slide.  Neighbouring panes are merged to
blocks of two, four, eight panes and so on, and a window is put together from one block
for each binary digit of its length.  A window of 1,000 panes takes 10 merges instead of
1,000 copies, and since nothing is ever taken out of a block, this works for minimum and
maximum as well as for sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.streaming.ticks import round_up


def window_totals(per_tick: DataFrame, value: str, merge: Callable[[Column], Column], width: int, slide: int,
                  last: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """``value`` merged over windows of ``width`` ticks every ``slide`` ticks.

    ``per_tick`` has ``tick``, ``keys`` and ``value``; ``merge`` is an aggregate function of
    parts in any order, such as ``F.max``.  Returns ``window_end_tick``, ``keys`` and
    ``value`` for the windows that end by ``last``, rounded up to the slide, and have rows.
    """
    if width % slide:
        raise ValueError("the slide must divide the window")

    def merged(parts: DataFrame) -> DataFrame:
        return parts.groupBy("pane", *keys).agg(merge(F.col(value)).alias(value))

    def later(blocks: DataFrame, panes: int) -> DataFrame:
        """The same blocks, counted for panes further on."""
        return blocks.withColumn("pane", F.col("pane") + panes)

    block = merged(per_tick.select(F.ceil(F.col("tick") / slide).cast("bigint").alias("pane"), *keys, value))
    panes, size, window, covered = width // slide, 1, None, 0
    while True:
        if panes & size:
            part = later(block, covered)
            window = part if window is None else window.unionByName(part)
            covered += size
        if covered == panes:
            break
        block = merged(block.unionByName(later(block, size)))
        size *= 2
    ends = merged(window).select((F.col("pane") * slide).alias("window_end_tick"), *keys, value)
    return ends.where(F.col("window_end_tick") <= round_up(last, slide))
