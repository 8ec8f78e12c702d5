"""Read the declared tables from a warehouse or from a folder of plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starchart.schema import (
    CODE_DIMENSIONS,
    DIMENSIONS,
    DRAFT_DIM_PATIENT,
    DRAFT_FACT,
    STAR_TABLES,
    Table,
)
from starchart.sources.store import TableStore


class Star(NamedTuple):
    """The star schema: four dimensions and the fact table."""

    patients: DataFrame
    allergens: DataFrame
    reactions: DataFrame
    severities: DataFrame
    facts: DataFrame

    @property
    def code_dimensions(self) -> tuple[DataFrame, ...]:
        """The allergen, reaction and severity dimensions."""
        return self.allergens, self.reactions, self.severities

    def events(self) -> DataFrame:
        """Left join the facts to every dimension, leaving nulls where there is no match.

        Uses plain equi-joins with the facts on the left and no hints, so the planner can broadcast
        the small dimensions and apply skew join optimization to the rest.
        """
        events_df = self.facts
        for table, dimension_df in zip(DIMENSIONS, self):
            events_df = events_df.join(dimension_df, table.primary_key, "left")
        return events_df


def plain_table_path(folder: str, table: Table) -> str:
    """Return the path of a table in a folder of plain Parquet tables."""
    return f"{folder}/{table.name}.parquet"


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read each table from the store in ``folder``, falling back to its ``plain_table_path``."""
    store = TableStore(spark, folder)
    return [
        (
            store.read(table.qualified_name)
            if table.qualified_name in store
            else spark.read.schema(table.ddl).parquet(plain_table_path(folder, table))
        )
        for table in tables
    ]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a single table; see ``read_tables``."""
    return read_tables(spark, folder, table)[0]


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the star schema in ``folder``."""
    return Star(*read_tables(spark, folder, *STAR_TABLES))


def read_draft_star(spark: SparkSession, folder: str) -> Star:
    """Read the unaudited patient dimension and facts in ``folder``, with the code dimensions."""
    return Star(
        *read_tables(spark, folder, DRAFT_DIM_PATIENT, *CODE_DIMENSIONS, DRAFT_FACT)
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of metrics via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pyarrow.table(columns), schema)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions to use the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
