"""Python stages: per-partition logic with no native form, run on executors over Arrow
batches.  Prefer native expressions; use this only for row logic Spark cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Stage = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def python_stage(df: DataFrame, stage: Stage, schema: str) -> DataFrame:
    """Apply a generator of pandas batches to every partition (``mapInPandas``)."""
    return df.mapInPandas(stage, schema)


def chain(*stages: Stage) -> Stage:
    """Compose stages by nesting, like chained generators."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for s in stages:
            batches = s(batches)
        return batches
    return run
