"""Helpers for inspecting every query plan a job executes, including intermediate plans."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql.classic.dataframe import DataFrame


def plan_of(df: DataFrame) -> str:
    """Return the physical plan before shuffle exchanges are inserted."""
    return df._jdf.queryExecution().sparkPlan().toString()


def intercept_plans(
    monkeypatch: pytest.MonkeyPatch, callback: Callable[[str], object]
) -> None:
    """Pass the plan of each DataFrame that is written, checkpointed or evaluated to `callback`."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: object) -> object:
            callback(plan_of(df))
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(DataFrame, "write", property(wrap_action(DataFrame.write.fget)))
    for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
