"""Profiles that grow with their data: stored parts that are merged instead of read again.

A profile of all cities needs only totals, row digests and first values of each city. These are
stored per city when its rows arrive. Adding a city, or replacing one, reads that city alone, and
the merged profile equals one made from all rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepole.operators import profiling
from lodgepole.sources import staging

TOTALS = (
    "part string, column_name string, type_class string, _rows bigint, non_null bigint, plain_numbers bigint, min_int bigint, max_int bigint, "
    "int_sum decimal(38,0), int_count bigint, min_value double, max_value double, double_sum double, double_count bigint")
DIGESTS = "part string, _digest binary, _n bigint"
FIRST_VALUES = "part string, column_name string, value string, _first bigint"


class ProfileStore:
    """Partial profiles under one folder, one part per city (or whatever label the rows carry)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _tables(self) -> dict[str, T.StructType]:
        return {name: T.StructType.fromDDL(ddl) for name, ddl in (("totals", TOTALS), ("digests", DIGESTS), ("first_values", FIRST_VALUES))}

    def add(self, rows: DataFrame, columns: Sequence[str], parts: Sequence[str], part: str = "city", position: str = "line_no") -> None:
        """Profile the rows of `parts` (values of column `part`) and store them, replacing what they had.

        `position` orders the rows of a part. A part without rows is stored as empty.
        """
        own = rows.where(F.col(part).isin(list(parts))).select(F.col(part).alias("part"), position, *columns)
        made = {
            "totals": profiling.column_totals(own, columns, "part"),
            "digests": profiling.digest_counts(own, columns, "part"),
            "first_values": profiling.first_values(own, columns, [position], "part"),
        }
        for name, schema in self._tables().items():
            staging.write_city_partitions(made[name].withColumnRenamed("dataset", "part"), f"{self.path}/{name}", schema, parts, city_col="part")

    def profile(self, dataset: str, order: DataFrame, columns: dict[str, str]) -> DataFrame:
        """The profile of all parts in `order(part, place)` together, as one dataset of that name.

        `columns` gives the dataset's columns and their classes (int, double, string or other).
        """
        def stored(name: str) -> DataFrame:
            table = staging.read_city_partitions(self.spark, f"{self.path}/{name}", self._tables()[name])
            # Built from a column: a literal label would be folded into the joins on dataset.
            return table.join(order, "part").withColumn("dataset", F.concat_ws("", F.lit(dataset), F.substring("part", 1, 0)))

        totals = profiling.merged_totals(stored("totals"))
        digests = stored("digests").groupBy("dataset", "_digest").agg(F.sum("_n").alias("_n"))
        first = stored("first_values").groupBy("dataset", "column_name", "value").agg(F.min(F.struct("place", "_first")).alias("_first"))
        wanted = profiling.dataset_columns_frame(self.spark, [(dataset, list(columns))])
        return profiling.assembled(wanted, columns, profiling.stats_of(totals), profiling.duplicates_of(digests), profiling.ranked_samples(first))
