"""Row weights that give a table the mix of another group of people (iterative proportional fitting)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycast.workspace import checkpoint_root

ROUNDS = 10


def matching_weights(rows: DataFrame, wanted: DataFrame, key: str, columns: list[str], rounds: int = ROUNDS) -> DataFrame:
    """``key`` and ``weight`` of each row, so that every column's values have the shares they have in ``wanted``.

    Rows of ``wanted`` whose value no row holds are left out of a column's shares.  Each
    round takes the columns in order and scales the weights of every value to its wanted
    share.  Weights average 1; all are null if no row matches.  The columns hold no nulls.

    Rows equal in the columns share a weight, so rounds run over the distinct
    combinations.  Only ratios of weights count before the last step, so sums over all are not needed in between.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(key, *columns).checkpoint()
    cells = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    wanted = wanted.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    for c in columns:
        held = wanted.groupBy(c).agg(F.sum("_rows").alias(f"_wanted_{c}")).join(rows.select(c).distinct(), c, "left_semi")
        cells = cells.join(held, c, "left")
    cells = cells.na.fill(0, [f"_wanted_{c}" for c in columns]).withColumn("_weight", F.lit(1.0)).checkpoint()
    for _ in range(rounds):
        for c in columns:
            held = cells.groupBy(c).agg(F.sum(F.col("_rows") * F.col("_weight")).alias("_held"))
            scaled = F.when(F.col("_held") > 0, F.col("_weight") * F.col(f"_wanted_{c}") / F.col("_held")).otherwise(0.0)
            cells = cells.join(held, c).withColumn("_weight", scaled).drop("_held").checkpoint()
    mean = cells.agg((F.sum(F.col("_rows") * F.col("_weight")) / F.sum("_rows")).alias("mean")).first()["mean"]
    weight = F.col("_weight") / F.lit(mean) if mean else F.lit(None).cast("double")
    return rows.join(cells, columns).select(key, weight.alias("weight"))
