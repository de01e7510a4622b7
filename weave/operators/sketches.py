"""Bounded-memory frequency summaries.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``counters`` entries per task, built from
Arrow batches with vectorised counts, then merges the per-task summaries (Agarwal et al., 2012,
"Mergeable summaries"). Every estimate is a lower bound within N/(counters+1) of the true count,
N being the number of items, and memory per task never exceeds ``counters`` entries plus one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weave.session import ship_package, work_dir


def _shrink(summary: pd.Series, counters: int) -> pd.Series:
    """Subtract the (counters+1)-th largest count from all entries and drop those left at zero."""
    if len(summary) <= counters:
        return summary
    cut = summary.nlargest(counters + 1).iloc[-1]
    summary = summary - cut
    return summary[summary > 0]


def _summaries(column: str, counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch[column].value_counts(), fill_value=0).astype("int64")
            summary = _shrink(summary, counters)
        yield pd.DataFrame({"item": summary.index.astype(object), "c": summary.to_numpy(dtype="int64")})

    return summarize


def heavy_hitters(items: DataFrame, column: str, k: int, counters: int) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with estimated counts (``item``, ``count_est``)."""
    ship_package(items.sparkSession)
    partial = items.select(column).mapInPandas(_summaries(column, counters), "item string, c long")
    # At most ``counters`` rows per task: small enough to checkpoint, so the pass over the items
    # is not repeated for the final selection.
    work_dir(items.sparkSession)
    merged = partial.groupBy("item").agg(F.sum("c").alias("c")).checkpoint(eager=True)
    # The merged summary has at most counters entries per task; shrinking it again needs only
    # its (counters+1)-th largest count, taken with a bounded top-k.
    top = merged.orderBy(F.desc("c")).limit(counters + 1).agg(F.count(F.lit(1)).alias("n"), F.min("c").alias("m"))
    row = top.first()
    cut = row["m"] if row["n"] > counters else 0
    return (
        merged.select("item", (F.col("c") - F.lit(cut)).alias("count_est"))
        .filter(F.col("count_est") > 0)
        .orderBy(F.desc("count_est"), "item")
        .limit(k)
    )
