"""Packs tokenized documents into training sequences using best-fit decreasing bin packing."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetmend.llm.frames import estimate_num_groups
from fleetmend.llm.tokens import Encoder

BYTES_PER_ID = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECE_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary())]
)
_PIECES_PER_BATCH = 1000
_SEQUENCES_PER_GROUP = 2**32


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, window: int = 2048
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids into full windows and a remainder.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text produces one piece with
    only ``end_id``. Duplicate rows are tokenized separately, and other columns are dropped.
    ``vocabulary`` is the content of a vocabulary file; see ``tokens.read_vocabulary``.
    """
    if window < 1:
        raise ValueError("window must be positive")
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_split_documents, vocabulary_bc, end_id, window), _PIECE_SCHEMA
    )


def estimate_packing_groups(docs: DataFrame, bytes_per_group: int = 2**24) -> int:
    """Estimate how many groups ``pack_pieces`` needs for about ``bytes_per_group`` of text in each.

    Each document adds 256 bytes of overhead, which also bounds the number of documents per group.
    """
    return estimate_num_groups(
        docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 256, bytes_per_group
    )


def pack_pieces(pieces: DataFrame, num_groups: int, window: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces are hash-partitioned into ``num_groups`` groups, so duplicate texts and the pieces of a
    very long document are spread evenly. Each group is packed using best-fit decreasing. Ties are
    broken by ``doc_id`` and ``start``, so the result does not depend on input partitioning.
    Sequence ids are unique but not consecutive. Other columns pass through.
    """
    pieces = pieces.drop("sequence_id", "offset")
    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    group_id = F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(num_groups))
    return (
        pieces.withColumn("sequence_id", group_id * _SEQUENCES_PER_GROUP)
        .groupBy("sequence_id")
        .applyInArrow(
            lambda table: _pack_group(table, window),
            StructType([*pieces.schema, *placement_fields]),
        )
    )


def assemble_sequences(
    packed: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into one row per training sequence.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` padded to the window, and ``pieces``, whose
    offsets and lengths mark the document boundaries for attention masking.
    """
    layout_cols = ("offset", "length", "doc_id", "start")
    padding = F.lit(pad_id.to_bytes(BYTES_PER_ID, "little"))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(
                F.collect_list(F.struct(F.struct(*layout_cols).alias("at"), "ids"))
            ).alias("parts"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(token_ids, window * BYTES_PER_ID, padding).alias("ids"),
            F.col("parts.at").alias("pieces"),
        )
    )


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree of counts."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, sequence_id: int, capacity: int) -> None:
        """Add a sequence that can hold ``capacity`` more tokens."""
        self._with_room[capacity].append(sequence_id)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit ``(sequence_id, capacity)`` for ``length``, or None if nothing fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return self._with_room[capacity].pop(), capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node //= 2


def pack_best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Pack the lengths by best fit in input order, returning each one's sequence id and offset."""
    open_sequences = OpenSequences(window)
    placements = []
    num_sequences = 0
    for length in lengths:
        if length > window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {window}"
            )
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        placements.append((sequence_id, window - capacity))
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
    return placements


def _pack_group(pieces: pa.Table, window: int) -> pa.Table:
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    local_ids, offsets = np.array(
        pack_best_fit(pieces["length"].to_pylist(), window), np.int64
    ).T
    return (
        pieces.drop_columns("sequence_id")
        .append_column(
            "sequence_id", pa.array(pieces["sequence_id"].to_numpy() + local_ids)
        )
        .append_column("offset", pa.array(offsets))
    )


def _split_documents(
    vocabulary: Broadcast, end_id: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def generate_pieces() -> Iterator[tuple]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary.value)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    yield doc_id, start, len(piece), len(ids), piece.tobytes()

    rows = generate_pieces()
    while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows))), schema=_PIECE_ARROW_SCHEMA
        )
