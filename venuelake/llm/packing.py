"""Pack tokenized documents into as few fixed-length training sequences as possible.

``split_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns each piece to a sequence, and
``assemble_sequences`` concatenates the token ids.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    concat_ranges,
    unpack,
)
from venuelake.llm.evolution import BIN_DTYPE, Island
from venuelake.llm.tasks import map_slices, ship_library
from venuelake.llm.tokenizing import ByteLevelTokenizer
from venuelake.operators.ranking import first_per_key, number_rows
from venuelake.sources.files import generate_unique_name
from venuelake.sources.workspace import store, new_work_path

SEQUENCE_TOKENS = 2048
LOT_PIECES = 8192
ISLANDS = 4
EPOCHS = 3
GENERATIONS = 60
INITIAL_NOISE_LEVELS = (0, 0.02, 0.05, 0.1, 0.2, 0.4)

_PACKINGS_SCHEMA = (
    "lot long, island int, lengths binary, packing binary, n_bins int, standing int"
)


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it if it exceeds ``capacity``, with the remainder first.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (binary, little-endian uint32). A null or empty text yields only ``end_id``. Each row is a separate document, even
    if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer = ByteLevelTokenizer.broadcast(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(rows: pa.RecordBatch) -> dict:
        ids, offsets = tokenizer.value.encode(rows["text"], end_id)
        counts = -(-np.diff(offsets) // capacity)
        doc_idx = offsets_to_row_indices(lengths_to_offsets(counts))
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        piece_offsets = np.append(
            0, offsets[doc_idx + 1] - (counts[doc_idx] - 1 - piece_idx) * capacity
        )
        return {
            "doc_id": rows["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_offsets[:-1] - offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "ids": pack(ids, piece_offsets),
        }

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_slices(
        texts,
        "text",
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    lot_pieces: int = LOT_PIECES,
    islands: int = ISLANDS,
    epochs: int = EPOCHS,
    generations: int = GENERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for pieces with ``doc_id``, ``piece`` and a positive ``length``.

    A full-length piece gets its own sequence. The rest are sorted by length and partitioned round-robin into lots of at
    most ``lot_pieces``, so all lots have the same length distribution. Each lot is bin-packed by an island-model
    genetic algorithm, with one Spark group per island. After each epoch, an island's best packing migrates to the next
    island in the ring. An island stops early once it reaches the lower bound on the sequence count. No lot is packed
    worse than by best-fit decreasing. All randomness derives from ``seed``, so retries and reruns are deterministic.

    Raises ``ValueError`` if a length is null, below 1 or above ``capacity``; ``split_into_pieces`` never produces one.
    """
    id_col = generate_unique_name("row")
    pieces = store(
        pieces.withColumn(id_col, F.monotonically_increasing_id()),
        new_work_path(pieces.sparkSession, "pieces"),
    )
    items = pieces.select(
        F.col(id_col).alias("row"), F.col("length").cast("long"), "doc_id", "piece"
    )
    items = number_rows(items, ["length", "doc_id", "piece", "row"], "rank")
    is_short = F.col("length") < capacity
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_short, n_invalid = pieces.agg(
        F.count_if(is_short), F.count_if(~has_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    n_lots = max(-(-n_short // lot_pieces), 1)
    lot_cols = {"lot": F.col("rank") % n_lots, "slot": F.expr(f"rank div {n_lots}")}
    lot_items = items.filter(is_short).withColumns(lot_cols)

    bin_assignments = _evolve(lot_items, capacity, islands, epochs, generations, seed)
    bin_window = Window.partitionBy("lot", "bin").orderBy(F.desc("rank"))
    offset = F.sum("length").over(bin_window) - F.col("length")
    packed = lot_items.join(bin_assignments, ["lot", "slot"]).select(
        "row", F.first("rank").over(bin_window), offset
    )
    placements = packed.union(
        items.filter(~is_short).select("row", "rank", F.lit(0))
    ).toDF(id_col, "sequence_id", "offset")
    return (
        pieces.drop("sequence_id", "offset")
        .join(placements.hint("shuffle_hash"), id_col)
        .drop(id_col)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``doc_ids``, ``lengths`` and concatenated token ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _evolve(
    lot_items: DataFrame,
    capacity: int,
    islands: int,
    epochs: int,
    generations: int,
    seed: int,
) -> DataFrame:
    """Run the genetic algorithm and return the ``bin`` of each ``lot`` and ``slot`` in the best packing of any island."""

    def init_populations(items: pa.Table) -> pa.Table:
        lot = items["lot"][0].as_py()
        lengths = items.sort_by("slot")["length"].to_numpy()
        tables = []
        for island_id in range(islands):
            island = Island(
                lengths, capacity, np.random.default_rng([seed, lot, island_id])
            )
            tables.append(
                _rows(
                    lot,
                    island_id,
                    island,
                    sorted(map(island.founder, INITIAL_NOISE_LEVELS), key=island.cost),
                )
            )
        return pa.concat_tables(tables)

    def evolve_island(key: tuple, individuals: pa.Table) -> pa.Table:
        lot, island_id, epoch = (part.as_py() for part in key)
        lengths = np.frombuffer(individuals["lengths"][0].as_py(), np.int64)
        island = Island(
            lengths, capacity, np.random.default_rng([seed, lot, island_id, 1 + epoch])
        )
        population = unpack(individuals.sort_by("packing")["packing"], BIN_DTYPE)[
            0
        ].reshape(-1, len(lengths))
        return _rows(
            lot,
            island_id,
            island,
            island.evolve(list(population), generations)[: len(INITIAL_NOISE_LEVELS)],
        )

    def explode_packings(rows: pa.RecordBatch) -> dict:
        bins, offsets = unpack(rows["packing"], BIN_DTYPE)
        row_indices = offsets_to_row_indices(offsets)
        return {
            "lot": rows["lot"].take(row_indices),
            "slot": np.arange(len(bins)) - offsets[row_indices],
            "bin": bins,
        }

    ship_library(lot_items.sparkSession)
    packings = (
        lot_items.select("lot", "slot", "length")
        .groupBy("lot")
        .applyInArrow(init_populations, _PACKINGS_SCHEMA)
    )
    current_island = F.col("island")
    next_island = (F.col("island") + 1) % islands
    destinations = F.when(
        F.col("standing") == 0, F.array(current_island, next_island)
    ).otherwise(F.array(current_island))
    for epoch in range(epochs):
        migrated = packings.withColumn("island", F.explode(destinations)).withColumn(
            "epoch", F.lit(epoch)
        )
        packings = migrated.groupBy("lot", "island", "epoch").applyInArrow(
            evolve_island, _PACKINGS_SCHEMA
        )
    best_packings = first_per_key(
        packings, ["lot"], ["n_bins", "standing", "island"]
    ).select("lot", "packing")
    return map_slices(
        best_packings, "packing", explode_packings, "lot long, slot long, bin int"
    )


def _rows(
    lot: int, island_id: int, island: Island, population: list[np.ndarray]
) -> pa.Table:
    """Convert an island's population, already sorted best first, to a table with one row per packing."""
    size = len(population)
    return pa.table(
        {
            "lot": np.full(size, lot),
            "island": np.full(size, island_id, np.int32),
            "lengths": [island.lengths.tobytes()] * size,
            "packing": [packing.tobytes() for packing in population],
            "n_bins": np.max(population, axis=1) + 1,
            "standing": np.arange(size, dtype=np.int32),
        }
    )
