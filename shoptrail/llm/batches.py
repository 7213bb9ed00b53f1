"""Apply vectorised Python functions to texts in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

# Maps a list of texts to output columns with one value per text.
TextFunction = Callable[[list[str]], Sequence]


def id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    With the default of 64 MB, each task uses several times that amount in off-heap memory.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_texts(
    df: DataFrame,
    func_factory: Callable[[], TextFunction],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns, using a function created once per task."""
    use_small_batches(df.sparkSession)
    passthrough_schema = df.drop("text").schema
    schema = StructType(
        [*passthrough_schema.toNullable(), *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for start, texts in iter_text_slices(batch["text"], slice_bytes):
                passthrough_columns = (
                    batch.slice(start, len(texts))
                    .select(passthrough_schema.names)
                    .columns
                )
                yield pa.record_batch(
                    [*passthrough_columns, *func(texts)], schema=arrow_schema
                )

    return df.mapInArrow(map_batches, schema)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, list[str]]]:
    """Yield (start index, texts) slices without splitting a text. Nulls become empty strings."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    for start, stop in runs(
        pc.binary_length(encoded).to_numpy() + _ROW_OVERHEAD_BYTES, slice_bytes
    ):
        yield start, [
            text.decode(errors="replace") for text in encoded[start:stop].to_pylist()
        ]


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into (start, stop) chunks that exceed ``limit`` by less than their last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
