"""Class labels and predictions: 1 is an attack, 0 is benign."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.missing import present_number
from loglens.functions.numbers import flag, null_to_zero

# Event types treated as attacks when a log has no ground-truth labels.
PROXY_ATTACK_EVENTS = ("error", "admin")

DEFAULT_THRESHOLD = 0.5


def event_in_set(event: Column, events: Collection[str]) -> Column:
    """Check whether the untrimmed event is in `events`, ignoring case; false for null."""
    return F.coalesce(
        F.lower(event).isin([name.lower() for name in events]), F.lit(False)
    )


def proxy_label(
    event: Column, attack_events: Collection[str] = PROXY_ATTACK_EVENTS
) -> Column:
    """Return 1 if the event is in `attack_events`, otherwise 0."""
    return flag(event_in_set(event, attack_events))


def as_label(raw_label: Column) -> Column:
    """Cast a raw label to an integer, treating unlabelled rows as benign."""
    return null_to_zero(present_number(raw_label.cast("double"))).cast("int")


def predict(score: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the score is at or above the threshold, otherwise 0."""
    return flag(score >= threshold)
