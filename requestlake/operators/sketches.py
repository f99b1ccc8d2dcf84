"""Probabilistic sketches for approximate queries with known error bounds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlake.functions.times import month_key
from requestlake.operators.service_levels import hours_to_close

# 2^15 HyperLogLog registers give a standard error below 0.6%.
KEY_SKETCH_BITS = 15

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000
TAIL_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

FREQUENT_SHARE = 0.005
FREQUENT_ERROR = 0.001

# 12 bits per key and 6 hash functions give a false positive rate of about 0.4%.
BLOOM_BITS_PER_KEY = 12
BLOOM_NUM_HASHES = 6
_BITS_PER_SHARD = 32_768


def build_monthly_key_sketches(raw: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of each month's keys."""
    # Hash the keys first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("unique_key"), KEY_SKETCH_BITS)
    return (
        raw.filter(F.isnotnull("unique_key"))
        .groupBy("file_month")
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts from the sketches alone."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("file_month"))
    return sketches.select(
        "file_month",
        "records",
        F.hll_sketch_estimate("sketch").alias("approx_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_keys_to_date"),
    )


def resolution_quantiles(
    requests: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the median and tail percentiles of time to close, by agency and month."""
    quantiles = F.percentile_approx("hours", list(TAIL_QUANTILES.values()), accuracy)
    return (
        requests.filter(F.col("closed_date") >= F.col("created_date"))
        .withColumn("hours", hours_to_close())
        .groupBy("agency", month_key("created_date").alias("created_month"))
        .agg(
            F.count("*").alias("n"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(TAIL_QUANTILES)
            ),
        )
    )


def find_frequent_texts(
    texts: DataFrame, share: float = FREQUENT_SHARE, error: float = FREQUENT_ERROR
) -> DataFrame:
    """Find every ``text`` with at least ``share`` of the rows, and none below ``share - error``.

    A frequent-items sketch with ``m`` counters has a count error below ``4 / m`` of the rows. It is
    sized for half the allowed error, and the threshold is set midway between the two bounds.
    """
    num_counters = round(8 / error)
    max_items = int(1 / (share - error)) + 1
    top_k = F.call_function(
        "approx_top_k", F.col("text"), F.lit(max_items), F.lit(num_counters)
    )
    return (
        texts.agg(top_k.alias("top"), F.count("*").alias("total_records"))
        .select(F.inline("top").alias("text", "approx_n"), "total_records")
        .filter(F.col("approx_n") >= F.col("total_records") * (share - error / 2))
    )


def count_bloom_filter_shards(expected_keys: int) -> int:
    """Return the number of Bloom filter shards needed for ``expected_keys`` keys."""
    return expected_keys * BLOOM_BITS_PER_KEY // _BITS_PER_SHARD + 1


def build_bloom_filter(keys: DataFrame, num_shards: int) -> DataFrame:
    """Build a Bloom filter of ``unique_key`` as a ``shard, bits`` table of 4 KB shards.

    All bits for a key fall in one shard, so the filter is built with an aggregation and probed with
    a join, and never has to fit on one machine.
    """
    return (
        keys.select(F.xxhash64("unique_key").alias("key_hash"))
        .distinct()
        .withColumn("shard", F.pmod("key_hash", F.lit(num_shards)))
        .repartition("shard")
        .select("shard", F.explode(F.array(*_bloom_bit_positions())).alias("bit"))
        .groupBy("shard")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )


def probe_bloom_filter(
    keys: DataFrame, bloom_filter: DataFrame, num_shards: int
) -> DataFrame:
    """Add ``maybe_seen`` to distinct keys. False means the key is definitely not in the filter."""
    maybe_seen = F.isnotnull("bits")
    for bit_position in _bloom_bit_positions():
        byte = F.substr("bits", F.shiftright(bit_position, 3).cast("int") + 1, F.lit(1))
        byte_value = F.conv(F.hex(byte), 16, 10).cast("int")
        maybe_seen &= F.bit_get(byte_value, (bit_position % 8).cast("int")) == 1
    return (
        keys.withColumn("key_hash", F.xxhash64("unique_key"))
        .withColumn("shard", F.pmod("key_hash", F.lit(num_shards)))
        .join(bloom_filter, "shard", "left")
        .select(*keys.columns, maybe_seen.alias("maybe_seen"))
    )


def _bloom_bit_positions() -> list[Column]:
    return [
        F.pmod(F.xxhash64("key_hash", F.lit(hash_index)), F.lit(_BITS_PER_SHARD))
        for hash_index in range(BLOOM_NUM_HASHES)
    ]
