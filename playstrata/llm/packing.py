"""Pack document chunks into training sequences without splitting them further.

Only the length histogram is collected to the driver, where ``BinPackingPlan`` packs it. Spark then assigns
row numbers to the chunks of each length and uses them to look up each chunk's placement in the plan.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.llm.arrays import sizes_to_offsets
from playstrata.llm.bin_plan import BinPackingPlan, Placement
from playstrata.llm.corpus import stepwise
from playstrata.operators.ranking import with_row_number
from playstrata.scratch import materialize


@stepwise
def assign_sequences(chunks: DataFrame, max_tokens: int) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a zero-based ``sequence_id`` and an ``offset`` in it.

    Chunks of equal length are assigned in ID order, so the result is deterministic. Other columns pass
    through one shuffle; existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError``
    if a length is null or outside 1 to ``max_tokens``. Empty input produces no sequences.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_tokens}."
        )
    counts = np.array(
        [histogram.get(length, 0) for length in range(max_tokens + 1)], np.int64
    )
    placements = np.array(
        BinPackingPlan(counts).placements,
        [(name, np.int64) for name in Placement._fields],
    )

    plan = chunks.sparkSession.sparkContext.broadcast(
        (sizes_to_offsets(counts), placements)
    )
    numbered = with_row_number(chunks, ["length"], ["doc_id", "piece"], "sequence_id")
    numbered = numbered.withColumn("offset", F.lit(0).cast("long"))
    return numbered.mapInArrow(partial(_place, plan), numbered.schema)


def build_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence, with ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = assigned_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _place(
    plan: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Populate the last two columns, ``sequence_id`` and ``offset``, from the plan.

    On input, ``sequence_id`` holds the one-based row number among chunks of the same length.
    """
    length_offsets, placements = plan.value
    placement_starts = length_offsets[placements["length"]] + placements["first_item"]
    for batch in batches:
        item_index = batch["sequence_id"].to_numpy() - 1
        matched = placements[
            np.searchsorted(
                placement_starts,
                length_offsets[batch["length"].to_numpy()] + item_index,
                "right",
            )
            - 1
        ]
        relative_bin, slot_index = np.divmod(
            item_index - matched["first_item"], matched["per_bin"]
        )
        placement_columns = [
            matched["first_bin"] + relative_bin,
            matched["offset"] + slot_index * matched["length"],
        ]
        yield pa.record_batch(
            [*batch.columns[:-2], *placement_columns], schema=batch.schema
        )
