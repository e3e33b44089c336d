"""Markov chain population projection from a table of transition probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.operators.joins import union_all
from tallywind.sources.scratch import materialize


def project_population(
    population: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Return the expected ``size`` of every ``state`` at each ``step`` from 0 to ``num_steps``.

    ``population`` lists every ``state`` with its current ``size``. ``transitions`` has the columns
    ``state``, ``next_state`` and ``chance`` (the probability), with at least one row per state.

    Uses repeated squaring. One DataFrame holds both the first n steps and, in rows with an
    ``origin``, the n-step transition matrix. Multiplying it by that matrix doubles n for both, so
    24 steps take five joins.
    """
    combined = union_all(
        [
            population.selectExpr("0 AS step", "state", "double(size) AS size"),
            transitions.selectExpr(
                "state AS origin", "next_state AS state", "chance AS size"
            ),
        ]
    )
    for exponent in range(num_steps.bit_length()):
        transition_matrix = combined.filter("step IS NULL").selectExpr(
            "origin AS state", "state AS next_state", "size AS chance"
        )
        shifted_step = (F.col("step") + 2**exponent).alias("step")
        product = (
            combined.join(transition_matrix, "state")
            .groupBy(shifted_step, "origin", F.col("next_state").alias("state"))
            .agg(F.expr("sum(size * chance) AS size"))
        )
        combined = materialize(combined.filter("step IS NOT NULL").unionByName(product))
    zero_fill = population.selectExpr(
        f"explode(sequence(0, {num_steps})) AS step", "state", "0D AS size"
    )
    sizes = union_all([zero_fill, combined.filter(F.col("step") <= num_steps)])
    return sizes.groupBy("step", "state").agg(F.sum("size").alias("size"))
