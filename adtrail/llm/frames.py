"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adtrail.session import require_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back from there.

    Later steps then see the same rows whatever is computed again, and a lost
    executor costs a read of those files instead of a run of the whole plan.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_shuffles(df: DataFrame) -> None:
    """Let Spark delete the shuffle files that nothing refers to any more.

    It does so when the driver's JVM collects garbage, which a job of many small rounds
    hardly ever makes it do, so their files would pile up on the executors' disks.
    """
    df.sparkSession.sparkContext._jvm.System.gc()


def binary_array(parts: Sequence[np.ndarray]) -> pa.Array:
    """An Arrow column that holds the bytes of one numpy array per row."""
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([p.nbytes for p in parts], out=offsets[1:])
    data = np.concatenate(parts).tobytes() if parts else b""
    return pa.Array.from_buffers(pa.large_binary(), len(parts),
                                 [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])


def batch(columns: dict[str, pa.Array | np.ndarray], schema: pa.Schema | None = None) -> pa.RecordBatch:
    """A record batch from named columns; large binaries become the plain type Spark reads."""
    arrays = []
    for values in columns.values():
        values = values if isinstance(values, pa.Array) else pa.array(values)
        arrays.append(values.cast(pa.binary()) if values.type == pa.large_binary() else values)
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def per_batch(work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]) \
        -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn a function of one record batch into one for ``mapInArrow``; numpy wraps silently in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for one in batches:
                if one.num_rows:
                    yield from work(one)
    return run
