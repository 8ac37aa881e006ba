"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans import (
    analysis,
    archive,
    audits,
    extracts,
    mail,
    predictions,
    profiles,
    statuses,
    summaries,
    updates,
    workbooks,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    summaries,
    extracts,
    statuses,
    profiles,
    audits,
    workbooks,
    archive,
    mail,
    updates,
    analysis,
    predictions,
)


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
