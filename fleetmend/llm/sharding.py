"""Partitions documents into shards of nearly equal byte size using a fixed set of virtual slots.

A document's slot is a hash of its text. Only the small slot-to-shard map is computed, versioned and
updated, so rebalancing moves whole slots and leaves all other documents in place. All document
processing uses the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.llm.frames import text_or_empty, unwrap_columns, wrap_columns
from fleetmend.operators.running import running
from fleetmend.sources.folders import Folder
from fleetmend.sources.writers import is_write_complete, literal_table, write_table

# The map is built on the driver and embedded in every query plan that uses it, so cap its size.
MAX_SLOTS = 2**17

_SHARD_MAP_SCHEMA = "virtual_slot int, shard int, spread boolean, n_shards int"


@dataclass(frozen=True)
class ShardMap:
    """A versioned mapping from virtual slots to shards.

    Identical texts hash to the same slot and so share a shard. The exception is ``spread``: skewed
    slots too large for one shard, whose documents are salted by id and rehashed across all slots.
    """

    version: int
    n_shards: int
    shard_of_slot: tuple[int, ...]
    spread: frozenset[int] = frozenset()

    @classmethod
    def round_robin(cls, n_shards: int, n_slots: int = 4096) -> ShardMap:
        """Create version 0 by assigning slots round-robin, without reading any data."""
        if not 1 <= n_shards <= n_slots <= MAX_SLOTS:
            raise ValueError(f"1 <= n_shards <= n_slots <= {MAX_SLOTS} must hold")
        return cls(0, n_shards, tuple(slot % n_shards for slot in range(n_slots)))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> ShardMap | None:
        """Load a fully written version (the latest by default), or return None if there is none."""
        dir_names = Folder(spark, folder).finished_writes("version=*")
        versions = [int(name.removeprefix("version=")) for name in dir_names]
        version = max(versions, default=None) if version is None else version
        if version not in versions:
            return None
        slots = sorted(
            spark.read.schema(_SHARD_MAP_SCHEMA)
            .parquet(f"{folder}/version={version}")
            .collect()
        )
        spread = frozenset(slot.virtual_slot for slot in slots if slot.spread)
        return cls(
            version, slots[0].n_shards, tuple(slot.shard for slot in slots), spread
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version alongside earlier ones. A completed version is never overwritten."""
        path = f"{folder}/version={self.version}"
        if is_write_complete(spark, path):
            raise FileExistsError(path)
        slots = [
            dict(
                virtual_slot=slot,
                shard=shard,
                spread=slot in self.spread,
                n_shards=self.n_shards,
            )
            for slot, shard in enumerate(self.shard_of_slot)
        ]
        write_table(literal_table(spark, slots, _SHARD_MAP_SCHEMA), path)

    def virtual_slot(self) -> Column:
        """Return a column expression for a document's virtual slot."""
        n_slots = F.lit(len(self.shard_of_slot))
        slot = F.pmod(F.xxhash64(text_or_empty()), n_slots)
        if self.spread:
            salted_slot = F.pmod(F.xxhash64(text_or_empty(), "doc_id"), n_slots)
            slot = F.when(slot.isin(sorted(self.spread)), salted_slot).otherwise(slot)
        return slot.cast("int")


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def rebalance_shards(
    shard_map: ShardMap,
    docs: DataFrame,
    n_shards: int | None = None,
    tolerance: float = 0.002,
) -> ShardMap:
    """Return the next version of the map, rebalanced to distribute ``docs`` evenly across shards.

    Slots move only out of removed shards and from larger shards to the smallest one, until shard
    sizes differ by at most ``tolerance`` times their mean or no move improves the balance.
    """
    n_shards = shard_map.n_shards if n_shards is None else n_shards
    if not 1 <= n_shards <= len(shard_map.shard_of_slot):
        raise ValueError("n_shards must lie between 1 and the number of slots")
    sizes = _compute_slot_sizes(shard_map, docs)
    target_size = sum(sizes) / n_shards
    if (
        skewed := {slot for slot, size in enumerate(sizes) if size > target_size}
        - shard_map.spread
    ):
        shard_map = replace(shard_map, spread=shard_map.spread | skewed)
        sizes = _compute_slot_sizes(shard_map, docs)
    shards = [
        shard if shard < n_shards else slot % n_shards
        for slot, shard in enumerate(shard_map.shard_of_slot)
    ]
    balanced = _balance_slots(shards, sizes, n_shards, tolerance * target_size)
    return ShardMap(shard_map.version + 1, n_shards, balanced, shard_map.spread)


def assign_shards(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to every row, without a shuffle."""
    lookup = F.split(F.lit(",".join(map(str, shard_map.shard_of_slot))), ",").cast(
        "array<int>"
    )
    docs_with_slot = docs.withColumn("virtual_slot", shard_map.virtual_slot())
    return docs_with_slot.withColumn("shard", lookup[F.col("virtual_slot")])


def with_positions(sharded: DataFrame) -> DataFrame:
    """Add ``position``, a zero-based row number within each shard, ordered by virtual slot and id.

    Tied rows get consecutive positions. No single task sorts an entire shard.
    """
    keys = {name: F.col(name) for name in ("shard", "virtual_slot", "doc_id")}
    wrapped = wrap_columns(sharded, one=F.lit(1), **keys)
    numbered = running(
        wrapped, ["shard"], ["virtual_slot", "doc_id"], {"so_far": (F.sum, "one")}
    )
    return unwrap_columns(numbered, position=F.col("so_far") - 1)


def write_shards(docs: DataFrame, shard_map: ShardMap, path: str) -> DataFrame:
    """Write the documents as Parquet partitioned by shard, using multiple tasks per shard."""
    sharded = assign_shards(docs, shard_map)
    sort_cols = ("shard", "virtual_slot", "doc_id")
    return write_table(
        sharded.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        path,
        ["shard"],
    )


def _compute_slot_sizes(shard_map: ShardMap, docs: DataFrame) -> list[int]:
    sizes = dict(
        docs.groupBy(shard_map.virtual_slot()).agg(F.sum(stored_size())).collect()
    )
    return [sizes.get(slot, 0) for slot in range(len(shard_map.shard_of_slot))]


def _balance_slots(
    shard_of_slot: Sequence[int], sizes: Sequence[int], n_shards: int, max_gap: float
) -> tuple[int, ...]:
    """Greedily move slots to the smallest shard from the largest one that has a slot that fits."""
    slots_by_shard: list[set[int]] = [set() for _ in range(n_shards)]
    for slot, shard in enumerate(shard_of_slot):
        slots_by_shard[shard].add(slot)
    loads = [sum(sizes[slot] for slot in slots) for slots in slots_by_shard]

    def try_move_slot() -> bool:
        target, *sources = sorted(range(n_shards), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            candidates = [
                slot for slot in slots_by_shard[source] if 0 < sizes[slot] < gap
            ]
            if gap > max_gap and candidates:
                slot = min(
                    candidates, key=lambda slot: (abs(2 * sizes[slot] - gap), slot)
                )
                slots_by_shard[source].remove(slot)
                slots_by_shard[target].add(slot)
                loads[source] -= sizes[slot]
                loads[target] += sizes[slot]
                return True
        return False

    while try_move_slot():
        pass
    assignments = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return tuple(assignments[slot] for slot in range(len(sizes)))
