"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`. An item over the limit gets its own slice."""
    cum_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cum_weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_weights, cum_weights[start] - weights[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `max_bytes` of `text`. Null texts become empty strings."""
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.string())
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        for row_slice in slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.StringArray], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF. It receives bounded chunks of non-null texts and must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in chunk_text_batches([pa.record_batch({"text": texts})])
            ]
        )

    return F.arrow_udf(apply, return_type)


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal integer keys, followed by the row count."""
    key_columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in key_columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans multiple batches.

    Unlike `applyInArrow`, this lets the caller process thousands of small groups per call.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(group_bounds(combined, keys)[-2])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each run delimited by `bounds`. Empty runs sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets that delimit each text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each run of numbers into one binary value, which Spark transfers much faster than an array."""
    buffers = (values.itemsize * bounds).astype(np.int32), values
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
