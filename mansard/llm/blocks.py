"""Deterministic hash partitioning of documents into blocks of bounded size.

Operators that need corpus-wide statistics run in passes: each block emits lookup keys, which are
resolved against the corpus and joined back to the block. Blocks are assigned by a hash of the id,
so neither a hot source nor a large group of duplicates can cause skew.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from mansard.llm.arrays import run_starts
from mansard.session import get_conf_bytes, get_shuffle_partitions

# A block's arrays use many times the memory of its text, so blocks are smaller than scan partitions.
_BLOCKS_PER_SCAN_TASK = 4
_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class Blocks:
    """A corpus in ``count`` blocks. Mapped functions receive ``doc_id`` and ``text``, sorted by id.

    Documents are keyed by id: rows with a null id are dropped, and rows that share an id are
    deduplicated, keeping the lexicographically greatest text. Null text is treated as empty.
    """

    docs: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        docs = (
            docs.select(F.col("doc_id").cast("long"), "text")
            .dropna(subset="doc_id")
            .fillna("")
        )
        total_bytes = (
            docs.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        scan_tasks = total_bytes / get_conf_bytes(
            docs.sparkSession, "spark.sql.files.maxPartitionBytes"
        )
        min_blocks = ceil(scan_tasks * _BLOCKS_PER_SCAN_TASK)
        return cls(docs, max(min_blocks, get_shuffle_partitions(docs.sparkSession)))

    def without(self, excluded_ids: DataFrame) -> "Blocks":
        """Exclude documents by ``doc_id``. The ids are appended as tombstone rows to avoid a join."""
        return replace(
            self, docs=self.docs.unionByName(excluded_ids.select("doc_id"), True)
        )

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column derived from each row's ``doc_id``."""
        return df.withColumn("block", self._block())

    def map(self, func: Callable[[pa.RecordBatch], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block, prepending a ``block`` column to the output ``schema``."""

        def process_block(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
            result = func(_resolve_documents(rows))
            return result.add_column(0, "block", pa.repeat(key[0], len(result)))

        return self._grouped().applyInArrow(process_block, f"block int, {schema}")

    def map_with(
        self,
        other: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``other`` on ``block`` and apply ``func`` to each cogroup."""
        cogrouped = self._grouped().cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, other_rows: func(_resolve_documents(rows), other_rows), schema
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).cast("int")

    def _grouped(self) -> GroupedData:
        return self.addressed(self.docs).groupBy("block")


def _resolve_documents(rows: pa.Table) -> pa.RecordBatch:
    """Deduplicate by id and drop ids that have a tombstone (a null-text row added by ``without``)."""
    sort_order = pc.sort_indices(
        rows,
        [("doc_id", "ascending"), ("text", "descending")],
        null_placement="at_start",
    ).to_numpy()
    first_indices = sort_order[run_starts(rows["doc_id"].to_numpy()[sort_order])]
    deduplicated = rows.take(
        first_indices[rows["text"].is_valid().to_numpy()[first_indices]]
    )
    return pa.record_batch(
        {name: deduplicated[name].combine_chunks() for name in ("doc_id", "text")}
    )
