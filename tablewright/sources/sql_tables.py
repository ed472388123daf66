"""Read SQL database tables in parallel over JDBC."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


@dataclass(frozen=True)
class SqlTable:
    """A JDBC table source. Filters and column pruning are pushed down to the database.

    If ``split_by`` names a numeric, date or timestamp partition column, ``tasks`` connections each fetch one range.
    ``options`` holds additional JDBC options, such as credentials.
    """

    url: str = field(repr=False)
    table: str
    split_by: str | None = None
    tasks: int = 16
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"url": self.url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
        return spark.read.format("jdbc").options(**defaults | self.options)

    def read(self, spark: SparkSession, bounds: tuple | None = None) -> DataFrame:
        """Read all rows. ``bounds`` sets the ``split_by`` range used for partitioning; it does not filter rows."""
        reader = self._reader(spark).option("dbtable", self.table)
        if self.split_by is None:
            return reader.load()
        bounds_query = f"SELECT MIN({self.split_by}) AS lowest, MAX({self.split_by}) AS highest FROM {self.table}"
        lower, upper = (
            bounds or self._reader(spark).option("query", bounds_query).load().first()
        )
        if lower is None:
            return reader.load()
        partition_options = {
            "lowerBound": str(lower),
            "upperBound": str(upper),
            "numPartitions": self.tasks,
        }
        return reader.options(partitionColumn=self.split_by, **partition_options).load()
