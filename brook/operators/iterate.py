"""Bounded iteration: step rows until they meet an exit test.

Each round applies ``step`` to the rows still running and counts a step;
rows meeting ``done`` leave.  Rounds are narrow projections, so Spark fuses
them; every ``check_every`` rounds the state is checkpointed to the shared
checkpoint folder (cutting the lineage, and surviving executor loss) and the
running rows are counted.  Reaching ``max_rounds`` with rows still running is
an error, never a silently truncated result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.session import ensure_checkpoint_dir


class RoundLimitExceeded(RuntimeError):
    """Rows were still running when the round limit was reached."""


def iterate_until(df: DataFrame, value: str, step: Callable[[Column], Column],
                  done: Callable[[Column], Column], max_rounds: int = 1000,
                  check_every: int = 8) -> DataFrame:
    """Return ``df`` with ``final_value`` and ``steps`` per row.

    A row that already meets ``done`` takes 0 steps.
    """
    ensure_checkpoint_dir(df.sparkSession)
    state = df.withColumn("final_value", F.col(value)).withColumn("steps", F.lit(0).cast("long"))
    rounds = 0
    while True:
        running = ~done(F.col("final_value"))
        remaining = state.where(running).limit(1).count()
        if remaining == 0:
            return state
        if rounds >= max_rounds:
            raise RoundLimitExceeded(f"rows still running after {max_rounds} rounds")
        batch = min(check_every, max_rounds - rounds)
        for _ in range(batch):
            running = ~done(F.col("final_value"))
            state = state.select(
                *[c for c in state.columns if c not in ("final_value", "steps")],
                F.when(running, step(F.col("final_value"))).otherwise(F.col("final_value")).alias("final_value"),
                (F.col("steps") + F.when(running, 1).otherwise(0)).alias("steps"))
        rounds += batch
        state = state.checkpoint(eager=True)
