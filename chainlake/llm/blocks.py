"""Searches of a set of queries against all vectors, block by block.

Each block of vectors lives in one task, which builds its index once; the queries are sent to
every block.  Queries are few beside the vectors, so what is shuffled grows with the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_ROWS = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor holds a null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def quantised_matrix(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component; shorter vectors end in zeros, which add nothing to an inner product."""
    out, lengths = np.zeros((len(vectors), width), np.int64), np.diff(vectors.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    return out


def for_products(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` as floating-point numbers if all their inner products are exact that way."""
    most = int(np.abs(vectors).max(initial=0))
    return vectors.astype(np.float64) if most * most * vectors.shape[1] < 1 << 53 else vectors


def search_blocks(vectors: DataFrame, queries: DataFrame, index: Callable[[pa.Array], object], schema: str,
                  rows: int, block_rows: int) -> DataFrame:
    """All answers of ``index(held).search(asked)``, a record batch of ``schema``, over all blocks.

    ``vectors`` and ``queries`` each have an ``id`` and other columns, which reach ``index`` and
    ``search`` as arrays of structs; a block's vectors come in order of their ids.  ``rows`` is the
    number of vectors; blocks hold about ``block_rows`` at most, fewer if that leaves cores idle.
    """
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-rows // block_rows), min(cores, rows // LEAST_ROWS))
    held = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", F.struct("*").alias("held"))
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", F.struct("*").alias("asked"))
    dealt = (held.unionByName(asked, allowMissingColumns=True).repartitionById(blocks, "block")
             .sortWithinPartitions(F.col("asked").isNotNull(), "id").select("held", "asked"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, found = [], None
        for batch in batches:
            first = pc.sum(batch["asked"].is_null()).as_py() or 0
            if first:
                parts.append(batch["held"].slice(0, first))
            if first < batch.num_rows:
                found = found or index(pa.concat_arrays(parts) if parts else batch["held"].slice(0, 0))
                parts = []
                yield found.search(batch["asked"].slice(first))

    return dealt.mapInArrow(search, schema)
