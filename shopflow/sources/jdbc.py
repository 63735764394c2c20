"""Bounded reads of a database table.

Spark's JDBC partition bounds only split the read into ranges; they never
filter rows. The bound predicate is therefore applied as an explicit filter,
which Spark pushes into the database query, so the result is the same for any
number of read partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bounded_query(table: DataFrame, id_column: str, lower: int = 1, keep: int = 2) -> DataFrame:
    """Rows with `id_column` >= `lower`, projected to the table's first `keep` columns."""
    first = table.columns[:keep]
    return table.where(F.col(id_column) >= F.lit(lower)).select(*first)


def read_jdbc_table(spark: SparkSession, url: str, table: str, id_column: str, num_partitions: int = 16,
                    properties: dict | None = None) -> DataFrame:
    """The whole `table` over JDBC, in up to `num_partitions` tasks with about as many rows each.

    The ids alone are read first, and their quantiles cut the table, so ids that
    crowd in one part of their range don't end up in one task. Every row belongs
    to exactly one task, also rows without an id or added in the meantime."""
    properties = properties or {}
    ends = f"(SELECT min({id_column}) AS lowest, max({id_column}) AS highest FROM {table}) ends"
    lowest, highest = spark.read.jdbc(url, ends, properties=properties).first()
    if lowest is None or num_partitions == 1:
        return spark.read.jdbc(url, table, properties=properties)
    ids = spark.read.jdbc(url, f"(SELECT {id_column} FROM {table}) ids", column=id_column, lowerBound=int(lowest),
                          upperBound=int(highest) + 1, numPartitions=num_partitions, properties=properties)
    shares = [i / num_partitions for i in range(1, num_partitions)]
    quantiles = ids.select(F.col(id_column).cast("double").alias("id")).approxQuantile("id", shares, 0.05 / num_partitions)
    return spark.read.jdbc(url, table, predicates=id_ranges(id_column, sorted({int(q) for q in quantiles})), properties=properties)


def id_ranges(id_column: str, cuts: list[int]) -> list[str]:
    """Conditions that split a table at `cuts`, which ascend; nulls go with the first."""
    starts = [f"{id_column} >= {cut}" for cut in cuts]
    ends = [f"{id_column} < {cut}" for cut in cuts]
    return [f"{ends[0]} OR {id_column} IS NULL", *(f"{start} AND {end}" for start, end in zip(starts, ends[1:])), starts[-1]]
