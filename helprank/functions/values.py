"""Column expressions for ratings, ages, missing values and literals."""

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from helprank.defaults import ACTION_RATINGS


def action_rate(
    action_type: Column, rates: Mapping[str, int] = ACTION_RATINGS
) -> Column:
    """Map an action type to its implicit rating, or null if it has no exact match in `rates`."""
    (first_type, first_rating), *others = rates.items()
    rating = F.when(action_type == first_type, first_rating)
    for other_type, other_rating in others:
        rating = rating.when(action_type == other_type, other_rating)
    return rating


def age_in_years(date_of_birth: Column, run_date: date) -> Column:
    """Return the run year minus the birth year, ignoring month and day."""
    return (run_date.year - F.year(date_of_birth)).cast("bigint")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def is_missing(value: Column, data_type: str) -> Column:
    """Check whether a value of SQL type `data_type` is null, empty, NaN or infinite."""
    return (
        F.coalesce(value == "", F.lit(True))
        if data_type == "string"
        else finite_or_null(value).isNull()
    )


def fill_by_type(value: Column, data_type: str) -> Column:
    """Cast a value to SQL type `data_type`, filling missing strings with '' and missing numbers with 0."""
    cast_value = value.cast(data_type)
    if data_type == "string":
        return F.coalesce(cast_value, F.lit(""))
    return F.coalesce(
        finite_or_null(cast_value) if data_type in ("double", "float") else cast_value,
        F.lit(0),
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array that Spark constant-folds into one literal, whereas `lit` builds an expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_thresholds_below(
    value: Column, steps_per_unit: int, max_step: int, *, inclusive: bool
) -> Column:
    """Count the thresholds k / `steps_per_unit`, for k from 0 to `max_step`, that are below the value.

    With `inclusive`, a threshold equal to the value also counts. The nearest threshold is compared directly
    with the value, so floating-point error in the multiplication cannot push a value across a threshold.
    """
    nearest_step = F.greatest(
        F.lit(0.0), F.least(F.rint(value * steps_per_unit), F.lit(float(max_step)))
    )
    threshold = nearest_step / steps_per_unit
    passes_threshold = value >= threshold if inclusive else value > threshold
    return nearest_step.cast("int") + passes_threshold.cast("int")
