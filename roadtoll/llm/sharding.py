"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., NSDI 2016)."""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537

# Caps the broadcast size while still allowing 100 slots per shard for 10,000 shards.
MAX_TABLE_SIZE = 1_000_003


def generate_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def fill_slots(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot of the lookup table.

    Each shard's name determines a permutation of the slots, and the shards claim their next free slot in
    round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard reassigns few
    slots other than its own. The result does not depend on the order of `shards`.
    """
    is_prime = table_size > 1 and all(
        table_size % factor for factor in range(2, math.isqrt(table_size) + 1)
    )
    if not is_prime or not 0 < len(set(shards)) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"There must be shards, and table_size must be a prime from their number to {MAX_TABLE_SIZE}"
        )
    preferences = {
        shard: _iter_preferred_slots(shard, table_size) for shard in sorted(shards)
    }
    shard_by_slot: dict[int, str] = {}
    for shard in islice(cycle(preferences), table_size):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(table_size)]


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Return the `fill_slots` mapping as a (`slot`, `shard`) DataFrame, exploded from a string literal."""
    index_by_shard = {
        shard: str(index) for index, shard in enumerate(sorted(set(shards)))
    }
    packed = ",".join(index_by_shard[shard] for shard in fill_slots(shards, table_size))
    slots = spark.range(1, numPartitions=1).select(
        F.posexplode(F.split(F.lit(packed), ",")).alias("slot", "number")
    )
    return slots.select(
        "slot", F.lit(list(index_by_shard))[F.col("number").cast("int")].alias("shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    table_size: int = TABLE_SIZE,
    key: str = "doc_id",
) -> DataFrame:
    """Add a `slot` column hashed from `key` and its `shard`, broadcasting the lookup table to avoid a shuffle.

    All rows are preserved regardless of their other columns. Rows with equal keys, including null keys, go to the
    same shard. Existing `slot` and `shard` columns are overwritten.
    """
    with_slot = df.withColumn(
        "slot", F.pmod(F.xxhash64(key), table_size).cast("int")
    ).drop("shard")
    lookup_table = build_lookup_table(df.sparkSession, shards, table_size)
    return with_slot.join(F.broadcast(lookup_table), "slot", "left").select(
        with_slot["*"], "shard"
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by `shard` to `path`, which must not exist yet, and return the written data.

    Adaptive query execution splits a large shard across tasks, so a skewed key yields more files, not a straggler.
    """
    df.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _iter_preferred_slots(shard: str, table_size: int) -> Iterator[int]:
    """Yield the slots in the shard's preference order. The table size is prime, so any step visits each slot once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    step = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * step) % table_size for i in range(table_size))
