"""Poisson binomial distribution: the number of successes in independent trials with unequal probabilities.

Direct convolution needs a whole group in one task. The characteristic function does not: it is a
product over the trials, so its logarithm is a sum that Spark partially aggregates before the shuffle. A
discrete Fourier inversion then gives the probabilities (Hong, "On computing the distribution function for
the Poisson binomial distribution", 2013).

Only counts within Bernstein's bound of the mean have non-negligible probability at double precision, and the
characteristic function of a high-variance distribution decays quickly. Together these leave at most about sixty
frequencies per group, regardless of the number of trials.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    ceil,
    col,
    cos,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sin,
    sqrt,
    when,
)

from matchlake.functions.numeric import clamp
from matchlake.operators.skew import with_group_summary

# Terms below exp(-40), about 4e-18, are lost to rounding when added to 1 in double precision.
_NEGLIGIBLE_LOG = 40.0


def _plan_inversion(trials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's totals, an odd ``period`` of counts from ``lowest``, and the frequency cutoff."""
    variance = col("variance")
    bernstein_bound = _NEGLIGIBLE_LOG / 3 + sqrt(
        _NEGLIGIBLE_LOG**2 / 9 + 2 * _NEGLIGIBLE_LOG * variance
    )
    highest = least(ceil(col("expected") + bernstein_bound), "trials")
    # The modulus at angle t is at most exp(-2 * variance * sin(t / 2) ** 2).
    max_half_angle = asin(
        sqrt(_NEGLIGIBLE_LOG / greatest(2 * variance, lit(_NEGLIGIBLE_LOG)))
    )
    return (
        trials.groupBy(*keys)
        .agg(
            count("*").alias("trials"),
            F.sum("target").alias("target"),
            F.sum("chance").alias("expected"),
            F.sum(
                col("chance").cast("double") * (1 - col("chance")).cast("double")
            ).alias("variance"),
        )
        .withColumn(
            "lowest", greatest(floor(col("expected") - bernstein_bound), lit(0))
        )
        .withColumn("period", (highest - col("lowest") + 1).bitwiseOR(1))
        .withColumn("frequencies", floor(col("period") * max_half_angle / math.pi))
    )


def _probability_between(lower: Column, upper: Column) -> Column:
    """Aggregate over a group's frequencies to compute ``P(lower <= successes <= upper)``."""
    lower = greatest(lower, "lowest")
    upper = least(upper, col("lowest") + col("period") - 1)
    range_size = greatest(upper - lower + 1, lit(0))
    angle = col("angle")
    midpoint_offset = (lower + upper - 2 * col("expected")).cast("double") / 2
    kernel = sin(range_size * angle / 2) / sin(angle / 2)
    fourier_term = (
        exp("log_modulus") * kernel * cos(col("phase") - angle * midpoint_offset)
    )
    return clamp((range_size + 2 * F.sum(fourier_term)) / col("period"), 0.0, 1.0)


def probabilities_against_target(trials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the probabilities that each group's success count is below, equal to or above its target.

    Each trial has a decimal ``chance`` from 0 to 1 and an integer contribution to the group's ``target``. The result
    has the keys, ``trials``, ``target``, ``expected``, ``p_below``, ``p_equal`` and ``p_above``.
    """
    inversion_params = _plan_inversion(trials, keys)
    group_columns = [*keys, "trials", "target", "expected", "lowest", "period"]
    # Use the complement of probabilities above 0.5. Working with the rarer outcome keeps every term small.
    reflected_trials = trials.select(
        *keys,
        least("chance", 1 - col("chance")).cast("double").alias("rare"),
        when(col("chance") > 0.5, -1).otherwise(1).alias("sign"),
    )
    p_rare, angle = col("rare"), col("angle")
    versine = 2 * F.pow(sin(angle / 2), 2)
    centred_phase = atan2(p_rare * sin(angle), 1 - p_rare * versine) - p_rare * angle
    spectrum = (
        with_group_summary(reflected_trials, inversion_params, keys, "trials")
        .withColumn("frequency", explode(sequence(lit(1), "frequencies")))
        .withColumn("angle", 2 * math.pi * col("frequency") / col("period"))
        .groupBy(*group_columns, "angle")
        .agg(
            F.sum(log1p(-2 * p_rare * (1 - p_rare) * versine) / 2).alias("log_modulus"),
            F.sum(col("sign") * centred_phase).alias("phase"),
        )
    )
    target = col("target")
    probabilities = spectrum.groupBy(*group_columns).agg(
        _probability_between(lit(0), target - 1).alias("p_below"),
        _probability_between(target, target).alias("p_equal"),
        _probability_between(target + 1, col("trials")).alias("p_above"),
    )
    return probabilities.drop("lowest", "period")
