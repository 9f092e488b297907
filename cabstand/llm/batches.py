"""Helpers for running vectorized code on Arrow text batches in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cabstand import filesystem
from cabstand.llm.tables import text_or_empty
from cabstand.scratch import create_scratch_folder, unique_name

# Intermediate arrays are tens of times larger than the text and are fastest when they fit in cache.
SLICE_BYTES = 1 << 19

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def apply_text_udf(
    docs: DataFrame, func: Callable[..., pa.Array], return_type: str, *extra_cols: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``text`` and ``extra_cols``.

    Returns a column of type ``return_type``. Null texts are passed to ``func`` as empty strings.
    """
    _prepare_session(docs.sparkSession)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[rows] for column in columns] for rows in iter_slices(columns[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return arrow_udf(apply, return_type)(text_or_empty(), *extra_cols)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, shipping this package so executors do not need it installed."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Repartition by the integer column ``key`` and apply ``func`` to batches of complete groups.

    Unlike ``applyInArrow``, this avoids a round trip per group, which matters with millions of
    tiny groups. The caller must keep group sizes bounded.
    """

    def apply(batches: Batches) -> Batches:
        for batch in _align_batches_to_groups(batches, key):
            yield from func(batch)

    return map_batches(df.repartition(key).sortWithinPartitions(key), apply, schema)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``; a larger row gets its own slice."""
    end_offsets = np.cumsum(byte_lengths(values) + 1)
    start = 0
    while start < len(values):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def as_bytes(values: pa.Array) -> list[bytes]:
    """Return each value as raw bytes, which may not be valid UTF-8."""
    return values.cast(pa.large_binary()).to_pylist()


def make_struct_array(**fields: Iterable) -> pa.StructArray:
    """Build a struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack numbers into binary values, ``lengths[i]`` in row i, which Spark treats as opaque."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat numeric array and the element count of each row."""
    values = np.frombuffer(b"".join(packed.to_pylist()), dtype)
    return values, byte_lengths(packed) // values.itemsize


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from the previous row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def iter_runs(keys: pa.Array) -> Iterator[slice]:
    """Return an iterator with one row slice per run of equal keys."""
    bounds = [*find_run_starts(keys.to_numpy()).tolist(), len(keys)]
    return map(slice, bounds, bounds[1:])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by ``key`` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_group_start or pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


@cache
def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to the executors, once per session.

    Several copies of each batch are held in Python and off-heap memory, and Spark's default lets
    a text batch grow to 64 MB. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, "4m")
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("cabstand"), "cabstand"):
            archive.writestr(name, source)
    zip_path = f"{create_scratch_folder(spark, 'code')}/{unique_name('cabstand')}.zip"
    filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
