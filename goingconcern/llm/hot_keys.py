"""Salted many-to-one joins for skewed join keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target limit on the bytes of a single key's rows that one task receives.
BYTES_PER_SALT = 32 << 20

# Caps the broadcast at a few megabytes. Any key beyond this limit is joined unsalted, and
# accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1 << 16

# Estimated shuffle size of a row with a few numeric columns.
_ROW_OVERHEAD_BYTES = 64


def estimate_key_bytes(payload_bytes: Column | None = None) -> Column:
    """Estimate a group's size by summing ``payload_bytes`` plus a fixed overhead per row."""
    return F.sum(
        F.lit(_ROW_OVERHEAD_BYTES)
        if payload_bytes is None
        else payload_bytes + _ROW_OVERHEAD_BYTES
    ).alias("load")


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of the join column ``key``, with the number of ``salts`` for each."""

    key: str
    salts: DataFrame | None

    @classmethod
    def of(cls, key_sizes: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys from each key's ``load`` in bytes. Salting never changes join results."""
        ranked_keys = key_sizes.filter(F.col("load") > BYTES_PER_SALT).orderBy(
            F.desc("load"), key
        )
        num_salts = F.ceil(F.col("load") / BYTES_PER_SALT).alias("salts")
        hot_keys = ranked_keys.limit(MAX_HOT_KEYS).select(key, num_salts).toArrow()
        return cls(
            key,
            key_sizes.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None,
        )

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        salt_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``skewed_df`` to ``lookup_df`` on the key. Supports inner and left joins.

        A hot key's rows in ``skewed_df`` are salted by a hash of the column ``salt_by``, and its
        row in ``lookup_df`` is replicated for every salt.
        """
        if self.salts is None:
            return skewed_df.join(lookup_df, self.key, how)

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = df.join(F.broadcast(self.salts), self.key, "left")
            return with_salt_counts.withColumn("salt", salt).drop("salts")

        num_salts = F.coalesce("salts", F.lit(1))
        salted_df = add_salt(skewed_df, F.pmod(F.xxhash64(salt_by), num_salts))
        replicated_df = add_salt(
            lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [self.key, "salt"], how).drop("salt")
