"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartflow.session import new_run_dir

#: A word: a run of anything but ASCII white space. ``bytes.split()`` cuts
#: UTF-8 text into the same words.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of a few numbers each that may be broadcast: some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read back.

    This cuts lineage: a lost executor costs the tasks it was running, not the
    steps before. The table lies below ``spark.checkpoint.dir``.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``limit`` rows.

    A larger one is returned as it is, so that Spark joins it by shuffle.
    """
    return F.broadcast(rows) if rows.count() <= limit else rows


#: Columns that operators work with. All others travel in one struct, so no name can clash.
_OWN = ("doc_id", "text", "source")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that operators don't read in the struct ``_rest``."""
    rest = [c for c in docs.columns if c not in _OWN]
    return docs.select(*(c for c in docs.columns if c in _OWN), F.struct(F.lit(0).alias("_"), *(docs[f"`{c}`"] for c in rest)).alias("_rest"))


def unpacked(rows: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, from rows that ``packed`` made."""
    return rows.select(*(F.col(c) if c in _OWN else F.col("_rest").getField(c).alias(c) for c in like.columns))


def document_key(docs: DataFrame) -> Column:
    """What identifies a document: its id, or its text where it has no id.

    The hash of a text is above 2**62, so that in a group documents with an id come first.
    """
    return F.coalesce(docs["doc_id"], F.shiftrightunsigned(F.xxhash64(docs["text"]), 2).bitwiseOR(F.lit(1 << 62)))


def held_out(doc_id: Column, parts: int) -> Column:
    """True for the documents kept out of training: CRC-32 of the id, modulo ``parts``, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 2, F.lit(False))


def map_texts(docs: DataFrame, of_batch: Callable[[list[bytes], pa.RecordBatch], list[pa.Array]],
              schema: str, keep: list[str]) -> DataFrame:
    """Run ``of_batch`` on the UTF-8 texts (null: empty) of one Arrow batch at a time.

    The columns in ``keep`` come back unchanged, followed by the arrays that
    ``of_batch`` returns, which ``schema`` names.
    """
    rows = docs.select(*keep, F.coalesce(docs["text"], F.lit("")).cast("binary").alias("_text"))
    made = StructType.fromDDL(schema).fields
    names = [*keep, *(f.name for f in made)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = of_batch(batch.column(len(keep)).to_pylist(), batch)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *arrays], names=names)

    return rows.mapInArrow(run, StructType([*(rows.schema[c] for c in keep), *made]))
