"""Loading the bibliographic input tables with declared schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet`` (a file or a folder of files). The file schema is
checked against the declared one before any data is read, so a renamed column or a changed type stops the job
instead of turning into NULLs. Only the columns a plan uses are read: Catalyst prunes the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scholarmail.schemas import INPUT_SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    found = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        got = found.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"column {field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}")
    return problems


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table, columns in declared order, after checking its schema."""
    declared = INPUT_SCHEMAS[name]
    raw = spark.read.parquet(table_path(folder, name))
    if check:
        problems = schema_problems(raw.schema, declared)
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return raw.select(*[f.name for f in declared.fields])


class Tables(Mapping[str, DataFrame]):
    """The input tables of one data folder, read on first use.

    Also accepts ready DataFrames (``Tables.of({...})``), which is how tests and streaming micro-batches pass
    their own rows through the same operators.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: Mapping[str, DataFrame] | None = None,
                 check: bool = True):
        self.spark = spark
        self.folder = folder
        self.check = check
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None or name not in INPUT_SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.folder, name, self.check)
        return self._frames[name]

    def __iter__(self):
        return iter(TABLE_NAMES if self.folder is not None else self._frames)

    def __len__(self) -> int:
        return len(TABLE_NAMES) if self.folder is not None else len(self._frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, for example a new classification release or one micro-batch."""
        merged = Tables(self.spark, self.folder, {**self._frames, **frames}, self.check)
        return merged

    def load(self, names: Iterable[str] | None = None) -> "Tables":
        for name in names or TABLE_NAMES:
            self[name]
        return self
