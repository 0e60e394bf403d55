"""Working on columns of texts inside tasks, a bounded slice at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Small enough for the arrays made from one slice to stay in the processor's cache.
SLICE_BYTES = 256 * 1024


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, in one array."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of integers between two offsets; 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The runs of values between offsets, as one list each."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The runs of bytes between offsets, as one value each. Nothing is copied."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the texts' offsets in it. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to ``limit`` at most. A larger element is a slice of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_size(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """``bounded_slices`` of texts by their bytes, or of lists by their elements."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return bounded_slices(measure(values).fill_null(0).to_numpy(), limit)


def arrow_udf_columns(
    function: Callable[..., dict],
    schema: str,
    *arguments: Column,
    limit: int = SLICE_BYTES,
) -> dict[str, Column]:
    """The columns of ``schema``, all computed in one Python call per slice of rows.

    The function takes an Arrow array for each argument, of which the first is the large one, and
    returns an array for each column. The rows' other columns never leave the JVM.
    """
    fields = StructType.fromDDL(schema)

    @F.arrow_udf(fields)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slice_by_size(batch.field(0), limit):
                columns = function(*batch[part].flatten())
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in fields.names], fields.names
                )

    result = compute(
        F.struct(
            *(argument.alias(f"_{place}") for place, argument in enumerate(arguments))
        )
    )
    return {name: result[name] for name in fields.names}
