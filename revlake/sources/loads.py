"""Tables that grow and change by loads, each switched in as a whole.

All loads of a table lie side by side in one folder, partitioned by load and
year.  A published state says which years of which load count, so a table can
take new rows without touching old files, or have some years replaced, and
readers see each change in one step.  Rows of a load that was never published,
or of a year that a later load replaced, are skipped by partition pruning.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from revlake.sources.versions import current_folders

LOAD = "load"
# Upper bound on rows per written file.
MAX_RECORDS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class LoadTable:
    """One table under ``root``: its columns, its year column, and the years served by each load."""

    root: str
    name: str
    schema: StructType
    year: str = "review_year"
    loads: tuple[tuple[str, tuple[int | None, ...]], ...] = ()

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def years(self) -> set[int | None]:
        return {y for _, served in self.loads for y in served}

    def current(self, published: dict[str, str]) -> LoadTable:
        """This table as last published (see ``current_folders``)."""
        return replace(self, loads=tuple((k, tuple(v)) for k, v in json.loads(published.get(self.name, "[]"))))

    def state(self) -> dict[str, str]:
        """What to publish for readers to see these loads."""
        return {self.name: json.dumps(self.loads)}

    def live(self, years: set[int | None] | None = None) -> Column:
        """Condition on load and year that holds for the rows that count."""
        groups: dict[tuple[int | None, ...], list[str]] = {}
        for load, served in self.loads:
            wanted = tuple(y for y in served if years is None or y in years)
            if wanted:
                groups.setdefault(wanted, []).append(load)
        either = [F.col(LOAD).isin(loads) & in_years(self.year, served) for served, loads in groups.items()]
        return reduce(Column.__or__, either, F.lit(False))

    def read(self, spark: SparkSession, years: set[int | None] | None = None) -> DataFrame:
        """The table's rows, or those of some years."""
        if not self.loads:
            return spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields]).add(LOAD, StringType())
        return spark.read.schema(stored).parquet(self.path).where(self.live(years)).select(*self.schema.fieldNames())

    def write(self, rows: DataFrame, spread: bool = True) -> tuple[str, tuple[int | None, ...]]:
        """Write ``rows`` as a load of its own, not published yet; return its name and years.

        Rows that lie in tasks by year already needn't be ``spread`` by it.
        """
        load = f"r{uuid.uuid4().hex}"
        path = f"{self.path}/{LOAD}={load}"
        rows = rows.select(*self.schema.fieldNames())
        writer = (rows.hint("rebalance", self.year) if spread else rows).write.option("compression", "zstd")
        writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(self.year).parquet(path)
        written = rows.sparkSession.read.schema(self.schema).parquet(path).select(self.year).distinct().collect()
        return load, tuple(sorted((r[0] for r in written), key=lambda y: (y is not None, y)))

    def appended(self, load: str, years: tuple[int | None, ...]) -> LoadTable:
        return replace(self, loads=(*self.loads, (load, years))) if years else self

    def without(self, years: set[int | None]) -> LoadTable:
        left = ((load, tuple(y for y in served if y not in years)) for load, served in self.loads)
        return replace(self, loads=tuple(x for x in left if x[1]))


def in_years(column: str, years: set[int | None] | tuple[int | None, ...]) -> Column:
    """Whether ``column`` is one of ``years``, null being a year like any other."""
    known = F.col(column).isin([y for y in years if y is not None])
    return F.coalesce(known, F.lit(False)) | F.col(column).isNull() if None in years else F.coalesce(known, F.lit(False))


def published_tables(spark: SparkSession, *tables: LoadTable) -> list[LoadTable]:
    """``tables`` of one root as last published, all from the same moment."""
    published = current_folders(spark, tables[0].root)
    return [t.current(published) for t in tables]
