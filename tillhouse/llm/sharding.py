"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
round-robin. Slot counts therefore differ by at most one, and adding or removing a shard reassigns few of the other
shards' slots. Assigning a row takes one hash and one lookup in the broadcast table.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import unpack_columns, pack_columns

# At least 100 slots per shard keeps the shards balanced to within 1%.
DEFAULT_SLOTS = 65_537
# Limits the broadcast size. The table depends only on the shards, never on the rows.
MAX_SLOTS = 2_000_003


def build_lookup_table(
    shards: int | Iterable[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count, or the active shard ids in any order."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 1 <= len(shard_ids) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"give at least one shard, and a prime number of slots between theirs and {MAX_SLOTS}"
        )
    table: list[int | None] = [None] * slots
    for shard, permutation in islice(
        cycle([(shard, _slot_permutation(shard, slots)) for shard in shard_ids]), slots
    ):
        table[next(slot for slot in permutation if table[slot] is None)] = shard
    return table


def with_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Both depend only on the string value of the ``key`` column, so equal keys and duplicate rows map to the same
    shard across clusters and runs. All null keys also map to a single shard.
    """
    shard_array = F.split(
        F.lit(",".join(map(str, build_lookup_table(shards, slots)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )
    slot = (
        F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots))
        .cast("int")
        .alias("slot")
    )
    return unpack_columns(
        pack_columns(df, slot).join(F.broadcast(lookup_df), "slot", "left"),
        "slot",
        "shard",
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Large shards are split across tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, isqrt(number) + 1)
    )


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return the slots in the shard's preference order. The table size is prime, so any stride visits each once."""
    offset, stride = divmod(
        int.from_bytes(sha256(str(shard).encode()).digest()), slots - 1
    )
    offset %= slots
    return ((offset + step * (stride + 1)) % slots for step in range(slots))
