"""Join helpers that choose a strategy from measured data sizes.

Spark estimates sizes from compressed files, and request keys compress about 100x. Tables that grow
with the data are therefore never broadcast based on that estimate.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlake.frames import unique_column_name
from requestlake.functions import ColumnOrName
from requestlake.functions.numbers import total
from requestlake.session import IntSetting, checkpointed

BROADCAST_BYTES = IntSetting("spark.requestlake.broadcastBytes", 32 * 1024 * 1024)
ROWS_PER_SALT = IntSetting("spark.requestlake.rowsPerSalt", 100_000)

# A key below this share of the rows is smaller than an average task's input on any cluster.
MIN_HOT_KEY_SHARE = 1e-5

_BYTES_PER_FIELD = 16
# Maximum size of the duplicate-key Bloom filter in 64-bit words, regardless of the key count.
_BLOOM_FILTER_WORDS = 2**20


def join_by_request(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two request-level tables on ``unique_key``.

    Uses a sort-merge join, as validated and served requests are already partitioned and sorted by it.
    """
    return left.join(right.hint("merge"), "unique_key", how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. ``df`` should be cheap to scan."""
    row_bytes = F.octet_length(F.struct("*").cast("string")).cast("long")
    ((total_bytes,),) = df.agg(
        total(row_bytes + _BYTES_PER_FIELD * len(df.columns))
    ).collect()
    return total_bytes <= BROADCAST_BYTES.value(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size of ``df`` allows it, else a sort-merge join."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a unique key and possible duplicates, shuffling only key hashes.

    Uses a Bloom filter of the duplicate keys. False positives put some unique keys on the duplicate
    side, more often as the filter fills up, but all rows of a key always land on the same side.
    ``df`` is scanned once eagerly and once per side, so it must be deterministic.
    """

    def word_index(key_hash: Column) -> Column:
        return F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))

    def bit_mask(key_hash: Column) -> Column:
        positions = (
            F.pmod(F.shiftright(key_hash, shift), F.lit(64)) for shift in (40, 48, 56)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), p.cast("int"))
            for p in positions
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

    probe_hash = F.xxhash64(key)
    dup_hash = F.col("key_hash")
    word_col = unique_column_name("word", df)
    bits_col = unique_column_name("bits", df)
    duplicates = df.groupBy(probe_hash.alias("key_hash")).count().filter("count > 1")
    bloom_filter = duplicates.groupBy(word_index(dup_hash).alias(word_col)).agg(
        F.bit_or(bit_mask(dup_hash)).alias(bits_col)
    )
    probed = df.join(
        F.broadcast(checkpointed(bloom_filter)),
        word_index(probe_hash) == F.col(word_col),
        "left",
    )
    maybe_duplicate = F.coalesce(bits_col, F.lit(0)).bitwiseAND(
        bit_mask(probe_hash)
    ) == bit_mask(probe_hash)
    return probed.filter(~maybe_duplicate).drop(word_col, bits_col), probed.filter(
        maybe_duplicate
    ).drop(word_col, bits_col)


def join_dimension(
    df: DataFrame, dim_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``dim_df``, which has one row per key. If it is large, scan ``df`` for hot keys."""
    if fits_broadcast(dim_df):
        return df.join(F.broadcast(dim_df), key, "left")
    key_counts = df.groupBy(key).agg(F.count("*").alias("n"))
    lookup_df = key_counts.join(
        dim_df.withColumn("_known", F.lit(True)).hint("merge"), key, "left"
    )
    lookup = LookupTable(lookup_df, [key], wanted=F.isnotnull("_known"))
    return lookup.attach(df, spread_by, "left").drop("_known")


class SkewJoiner:
    """Salts hot keys in joins, based on the per-key row count ``n`` in ``key_counts``.

    A key is hot if its row count exceeds the rows-per-salt threshold. The threshold scales with the
    total row count, so there are never more than ``1 / MIN_HOT_KEY_SHARE`` hot keys to broadcast.
    """

    def __init__(self, key_counts: DataFrame, keys: Sequence[str]):
        ((total_rows, max_count),) = key_counts.agg(
            total("n"), F.coalesce(F.max("n"), F.lit(0))
        ).collect()
        rows_per_salt = max(
            ROWS_PER_SALT.value(key_counts.sparkSession), total_rows * MIN_HOT_KEY_SHARE
        )
        self._salts = None
        if max_count > rows_per_salt:
            self._salts = (
                key_counts.filter(F.col("n") > rows_per_salt)
                .groupBy(F.xxhash64(*keys).alias("_key_hash"))
                .agg(F.ceil(F.sum("n") / rows_per_salt).alias("_salts"))
            )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[ColumnOrName],
        how: str = "inner",
    ) -> DataFrame:
        """Inner- or left-join, salting ``left`` on ``spread_by`` and replicating hot keys in ``right``."""
        if self._salts is None:
            return left.join(right.hint("merge"), list(keys), how)
        hash_col, count_col, salt_col = (
            unique_column_name(name, left, right) for name in ("key", "n", "salt")
        )

        def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
            return (
                df.withColumn(hash_col, F.xxhash64(*keys))
                .join(
                    F.broadcast(self._salts.toDF(hash_col, count_col)), hash_col, "left"
                )
                .withColumn(salt_col, salt_expr)
                .drop(hash_col, count_col)
            )

        num_salts = F.coalesce(count_col, F.lit(1))
        row_hash = F.xxhash64(*spread_by)
        has_null_key = F.array_max(F.array(*map(F.isnull, keys)))
        salted_left = add_salt(
            left, F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))
        )
        replicated_right = add_salt(
            right, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_left.join(
            replicated_right.hint("merge"), [*keys, salt_col], how
        ).drop(salt_col)


class LookupTable:
    """A table with one or a few rows per key, joined to a table with many rows per key.

    ``lookup_df`` must have a column ``n`` with each key's row count in the larger table. Only
    entries that satisfy ``wanted`` are joined, but all entries are used to detect hot keys.

    The entries are checkpointed and measured once. If small, they are broadcast and the larger
    table is not shuffled. Otherwise each hot key is salted in proportion to its row count.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], wanted: Column | None = None
    ):
        self._keys = list(keys)
        wanted = F.lit(True) if wanted is None else wanted
        may_be_hot = F.col("n") > ROWS_PER_SALT.value(lookup_df.sparkSession)
        checkpointed_df = checkpointed(lookup_df.filter(wanted | may_be_hot))
        self._values = checkpointed_df.filter(wanted).drop("n")
        self._hot_keys = (
            None if fits_broadcast(self._values) else SkewJoiner(checkpointed_df, keys)
        )

    def attach(
        self, df: DataFrame, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join ``df`` to this table, hashing ``spread_by`` to salt any hot keys."""
        if self._hot_keys is None:
            return df.join(F.broadcast(self._values), self._keys, how)
        return self._hot_keys.join(df, self._values, self._keys, spread_by, how)
