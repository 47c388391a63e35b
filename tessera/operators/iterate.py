"""Driver loops of DataFrame jobs with bounded plans.

Every round of an iterative job (PageRank, closure, vertex programs) adds joins
and aggregates to the lineage.  ``Loop`` cuts it with reliable checkpoints to the
shared checkpoint folder every few rounds, so plans stay small and a lost
executor costs at most the rounds since the last checkpoint.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame

from tessera.session import ensure_checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def iterate(state: DataFrame, step: Callable[[DataFrame, int], DataFrame], rounds: int,
            checkpoint_every: int = 4) -> DataFrame:
    """Apply ``step(state, round)`` for rounds 1..``rounds``, checkpointing periodically."""
    for r in range(1, rounds + 1):
        state = step(state, r)
        if r % checkpoint_every == 0 or r == rounds:
            state = checkpointed(state)
    return state
