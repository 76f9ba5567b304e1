"""Running NumPy kernels over a column in Arrow batches of bounded size."""

import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 1024 * 1024

# Spark's default batch of 10,000 rows is tens of megabytes of documents, and several copies are
# held off-heap. This limit applies unless the session configures its own.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

Kernel = Callable[[pa.Array], pa.Array]

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes`` from an array of strings or string structs.

    A slice may exceed the limit by one value.
    """
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    sizes = sum(pc.binary_length(field).fill_null(0).to_numpy() for field in fields)
    starts = lengths_to_offsets(sizes)[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // max_bytes)) + 1), len(values)]
    for start, stop in zip(boundaries, boundaries[1:]):
        if stop > start:
            yield values.slice(start, stop - start)


def apply_batched(
    kernel: Kernel, values: Column, return_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``kernel`` to a column slice by slice, bounding its memory use at any batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch, max_bytes))
        pa.default_memory_pool().release_unused()

    conf = SparkSession.active().conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    # Mark the UDF nondeterministic to block filter pushdown, which would run the kernel twice.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def broadcast_kernel(spark: SparkSession, kernel: Kernel) -> Kernel:
    """Broadcast a fixed-size kernel so that workers reuse its cached state across tasks."""
    broadcast = spark.sparkContext.broadcast(_PickleByValue(kernel))
    return lambda values: broadcast.value(values)


class _PickleByValue:
    """Wrapper that unpickles as the kernel. A plain broadcast pickles its class by reference."""

    def __init__(self, kernel: Kernel):
        self.kernel = kernel

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.kernel),)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the distinct words, each word's dictionary index, and the word count per text.
    """
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(parts).filter(non_empty).to_numpy()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the byte length of each."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of integers. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])
