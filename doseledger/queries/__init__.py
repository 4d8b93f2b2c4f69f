"""Predefined queries over a directory of input tables, each a function of `(spark, data_dir)`.

Queries that write output use the application's scratch directory and return the data read back
from it. To retain the output, call the underlying job with your own output directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from doseledger.queries import (
    analysis,
    cleaning,
    coverage,
    economy,
    estimates,
    measures,
    quality,
    reports,
    shaping,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (reports, economy, coverage, analysis, estimates, quality)
SINGLE_STEP_MODULES = (measures, shaping, cleaning)


def build_catalogue(
    modules: Sequence[ModuleType] = TOPIC_MODULES + SINGLE_STEP_MODULES,
) -> dict[str, Query]:
    """Return the public query functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
