"""Delay calculations. Rates are in seconds of delay gained per scheduled minute."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardiline.functions.numbers import clip

# Plausible ranges; outliers come from incidents or bad data and are clipped.
HOP_MINUTES_RANGE = (0.5, 60.0)
HEADWAY_MINUTES_RANGE = (1.0, 120.0)
RATE_RANGE = (-60.0, 300.0)
DELAY_SECONDS_RANGE = (-300.0, 1800.0)

# Defaults for missing values.
DEFAULT_HOP_MINUTES = 3.5
DEFAULT_HEADWAY_MINUTES = 10.0
DEFAULT_RATE = 4.4

# Observation count at which an edge's prior and the model have equal weight.
PRIOR_HALF_WEIGHT = 20

# Inclusive upper bounds, in seconds, of the LOW and MED severity levels.
LOW_DELAY_THRESHOLD = 30
MEDIUM_DELAY_THRESHOLD = 180


def hop_minutes(*candidates: Column) -> Column:
    """Return the first non-null running time, or the default, clipped to `HOP_MINUTES_RANGE`."""
    return clip(F.coalesce(*candidates, F.lit(DEFAULT_HOP_MINUTES)), HOP_MINUTES_RANGE)


def delay_rate(gain_seconds: Column, minutes: Column) -> Column:
    """Return the delay gained per scheduled minute, clipped to `RATE_RANGE`."""
    return clip(gain_seconds / minutes, RATE_RANGE)


def prior_weight(observation_count: Column) -> Column:
    """Return the blend weight of an edge's prior, which rises from 0 towards 1 with the observation count."""
    return F.when(
        observation_count > 0,
        observation_count / (observation_count + PRIOR_HALF_WEIGHT),
    ).otherwise(0.0)


def blend_rates(weight: Column, prior_rate: Column, model_rate: Column) -> Column:
    """Return the weighted average of the prior and model rates, where `weight` applies to the prior."""
    return weight * prior_rate + (1 - weight) * model_rate


def severity(delay_seconds: Column) -> Column:
    """Bucket a delay into the planner's severity levels: LOW, MED or HIGH. Returns null for a null delay."""
    return (
        F.when(delay_seconds <= LOW_DELAY_THRESHOLD, "LOW")
        .when(delay_seconds <= MEDIUM_DELAY_THRESHOLD, "MED")
        .when(delay_seconds > MEDIUM_DELAY_THRESHOLD, "HIGH")
    )
