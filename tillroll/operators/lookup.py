"""Key filters that prune a large table to the rows a batch references, before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.runtime import BROADCAST_ROWS

# Ranges of about 16 million consecutive ids are assigned to buckets round-robin.
RUN_BITS = 24
NUM_BUCKETS = 1_024

# A prime just under 2**27. Caps the ``split_by_key_bitmap`` broadcast at two million words, regardless of id count.
SIEVE_BITS = 134_217_689


def bucket_id(key: str) -> Column:
    """Return the storage bucket for an id. When ids increase over time, a batch touches only a few buckets."""
    return F.pmod(F.shiftright(F.zeroifnull(key), RUN_BITS), NUM_BUCKETS)


def split_by_key_bitmap(
    table: DataFrame, batch_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a table, without shuffling it, into rows that may match a batch's ids and rows that definitely do not.

    Each id in the batch sets one bit in a bitmap, whose non-zero words are broadcast. Collisions cause false
    positives, so the first DataFrame still needs an exact join.
    """
    bit_idx = F.pmod(F.col(key).cast("long"), SIEVE_BITS)
    word_idx = F.shiftright(bit_idx, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
    )
    bitmap_df = batch_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = table.join(F.broadcast(bitmap_df), word_idx == F.col("_word"), "left")
    is_set = (F.col("_bits").bitwiseAND(bit_mask) != 0).eqNullSafe(True)
    return joined_df.filter(is_set).select(table.columns), joined_df.filter(
        ~is_set
    ).select(table.columns)


class KeyFilter:
    """A filter built from a batch's ids, for other tables with the same id column.

    The id range is pushed down to the Parquet scan, which skips row groups outside it, and stored tables read
    only the matching ``buckets``. This avoids most I/O when ids increase over time, and is harmless when they
    do not. The batch is read more than once, so it should be stored or materialised.
    """

    def __init__(self, batch_df: DataFrame, key: str):
        agg_exprs = F.min(key), F.max(key), F.count("*"), F.collect_set(bucket_id(key))
        min_id, max_id, num_rows, buckets = batch_df.agg(*agg_exprs).first()
        self.key = key
        self.buckets = set(buckets)
        self._batch = batch_df
        self._in_range = F.col(key).between(min_id, max_id)
        self._is_small = num_rows <= BROADCAST_ROWS
        self._ids = (
            F.broadcast(batch_df.select(key))
            if self._is_small
            else batch_df.select(key).distinct()
        )

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows that match one of the batch's ids."""
        return (
            table.filter(self._in_range)
            .join(self._ids, self.key, "left_semi")
            .select(table.columns)
        )

    def narrow(self, table: DataFrame) -> DataFrame:
        """Prefilter a table before a join, keeping unmatched rows if dropping them would require a shuffle."""
        return self.rows_of(table) if self._is_small else table.filter(self._in_range)

    def sift(self, table: DataFrame) -> DataFrame:
        """Apply ``narrow``, plus a bitmap for large batches that drops most unmatched rows for any id distribution."""
        filtered_df = self.narrow(table)
        return (
            filtered_df
            if self._is_small
            else split_by_key_bitmap(filtered_df, self._batch, self.key)[0]
        )


class BitmapKeyFilter(KeyFilter):
    """A ``KeyFilter`` for scattered ids, which lets a stored table bitmap-filter its layers before merging them."""

    def narrow(self, table: DataFrame) -> DataFrame:
        return split_by_key_bitmap(table.filter(self._in_range), self._batch, self.key)[
            0
        ]
