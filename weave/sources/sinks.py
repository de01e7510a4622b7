"""Sinks that user code supplies, one for each partition of the data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pandas as pd
from pyspark.sql import DataFrame

from weave.session import ship_package


def write_through(records: DataFrame, open_sink: Callable[[], AbstractContextManager], schema: str) -> DataFrame:
    """What sinks return for ``records``, as rows of ``schema``.

    On the workers, ``open_sink()`` is entered once for each partition and gives an object whose ``write`` takes a pandas
    frame of records and returns one of results. It is left when the partition ends and also after an error, which fails the
    job. As with any task, a partition that is tried again opens its sink again.
    """
    ship_package(records.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open_sink() as sink:
            for frame in frames:
                yield sink.write(frame)

    return records.mapInPandas(run, schema)


class CellSink:
    """Turns records of a row key and one value into cells of a wide table."""

    def __init__(self, tbl: str, family: str, qualifier: str):
        self.names = {"tbl": tbl, "family": family, "qualifier": qualifier}

    def __enter__(self) -> CellSink:
        return self

    def __exit__(self, *error) -> None:
        return None

    def write(self, records: pd.DataFrame) -> pd.DataFrame:
        return records.set_axis(["rowkey", "value"], axis=1).assign(**self.names)[["tbl", "rowkey", "family", "qualifier", "value"]]
