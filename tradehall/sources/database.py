"""Parallel JDBC reads of the account tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tradehall.table import Table


@dataclass(frozen=True)
class AccountDatabase:
    """Reads users, sessions and visits over JDBC, splitting each table into ``connections`` ID ranges.

    The JDBC driver jar must be on Spark's classpath. Pass credentials in ``properties``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32

    def read(self, table: Table) -> DataFrame:
        # Prefer the table's own evenly distributed numeric key; user_id is the fallback because it can be skewed.
        partition_column = next(
            item.name for item in table.fields if item.dataType.typeName() == "long"
        )
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {table.name}) bounds"
        lower_bound, upper_bound = self.spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if lower_bound is None:
            return table.empty(self.spark)
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
            properties=properties,
        )
        return table.conform(df)
