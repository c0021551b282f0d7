"""Surrogate keys that are stable across loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_row_index
from tillroll.runtime import union_by_name
from tillroll.warehouse.tables import AppendTable

_SCHEMA = "dimension string, natural_id bigint, load_no int, surrogate_key bigint"
_NATURAL_KEY = ["dimension", "natural_id"]


class SurrogateKeyMap:
    """Persistent mapping from natural keys to surrogate keys.

    Keys come from a single gapless sequence rather than a hash, so they cannot collide at any scale.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = AppendTable(spark, folder, "dimension_keys", _SCHEMA)

    def extend(self, load_no: int, **dimensions: DataFrame) -> None:
        """Assign surrogate keys to new dimension members and record the load number.

        Each DataFrame is passed by dimension name and must have a ``<name>_id`` column.
        """
        existing = self.table.read()
        incoming = union_by_name(
            df.select(F.lit(name), f"{name}_id").toDF(*_NATURAL_KEY)
            for name, df in dimensions.items()
        )
        new_df = with_row_index(
            incoming.distinct().join(existing, _NATURAL_KEY, "left_anti"),
            "place",
            *_NATURAL_KEY,
        )
        max_key = F.coalesce(existing.agg(F.max("surrogate_key")).scalar(), F.lit(0))
        key_columns = {
            "load_no": F.lit(load_no),
            "surrogate_key": max_key + F.col("place") + 1,
        }
        self.table.append(self.table.next_batch(), new_df.withColumns(key_columns))

    def read(self) -> DataFrame:
        return self.table.read()
