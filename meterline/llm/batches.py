"""Running a Python function over Arrow batches of a DataFrame's rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Texts run from empty to megabytes, so batches are kept short and bounded in bytes.
BATCH_ROWS = 512
BATCH_BYTES = 8 << 20
LONGEST_KEPT = 200


def prepare(spark: SparkSession) -> SparkSession:
    """Bound the size of the batches sent to Python workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def release_memory() -> None:
    """Give back what Arrow keeps of a task's batches: workers wait for the next task, often one that needs none of it."""
    pa.default_memory_pool().release_unused()


def map_rows(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], list]], schema: str) -> DataFrame:
    """``mapInArrow`` where ``start()`` makes a task's batch function once.

    The function returns one Arrow array per column of ``schema``.
    """
    prepare(df.sparkSession)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(work(batch), names=names)
        release_memory()

    return df.mapInArrow(run, schema)


class Remembered(dict):
    """Values computed once per key, within a bounded memory.

    When ``kept`` entries are reached they become the older generation; entries
    of it that are asked for again move back, the rest are dropped next time.
    Texts longer than ``LONGEST_KEPT`` are not kept.
    """

    def __init__(self, compute: Callable, kept: int):
        super().__init__()
        self.compute, self.kept, self.older = compute, kept, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if isinstance(key, str) and len(key) > LONGEST_KEPT:
                return value
        if len(self) >= self.kept:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(name).to_pylist()]


def vocabulary_bytes(path: str | None, default_name: str) -> bytes:
    """A tokenizer file's bytes, from ``path`` or from the folder in TOKENIZER_DIR.

    Read where the job starts and shipped with the task, so executors need no
    copy. Vocabulary files are a few megabytes.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default_name), "rb") as f:
        return f.read()


def lists_of(values: bytes, lengths: list[int], width: int, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from concatenated little-endian values and each row's count."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    flat = pa.Array.from_buffers(kind, len(values) // width, [None, pa.py_buffer(values)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def encode_words(texts: pa.Array, encode: Callable[[str], bytes]) -> list[bytes]:
    """32-bit ids of texts whose words stand between single spaces.

    Each distinct word is encoded once, and the ids of all words are then put
    together by array operations.
    """
    words = pc.split_pattern(texts, " ")
    distinct = words.flatten().dictionary_encode()
    parts = list(map(encode, distinct.dictionary.to_numpy(zero_copy_only=False).tolist()))
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    which = distinct.indices.to_numpy()
    counts = sizes[which]
    ends = np.cumsum(counts)
    # Where each id comes from: its word's ids begin at a known place.
    source = np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - counts), counts)
    source += np.arange(len(source))
    ids = np.frombuffer(b"".join(parts), np.int32)[source]
    bounds = np.concatenate([[0], ends])[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
    return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
