"""Token ids of a corpus in compact binary files that can be read from any block.

Documents are encoded in ascending ``doc_id`` order, an end id follows each,
and the ids of all documents form one sequence, cut into blocks of 128. A
block stores its smallest id, the other ids as differences to it packed at a
width that fits nine in ten of them, and the rest as exceptions (patched frame
of reference). Each file ends with its blocks' start bytes, its documents and
their lengths, so a reader can go straight to a block.

A writing task names its file freshly and the file list is a table committed
by Spark, so a task that is run again after a lost executor leaves at worst a
file that no list names.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.batches import Remembered, encode_words, lists_of, prepare, texts_of, vocabulary_bytes
from meterline.session import materialize, new_run_dir

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK = 128
PACKED_SHARE = 0.9
# Blocks packed or read in one step: half a million ids.
STEP_BLOCKS = 4096
KEPT_WORDS = 500_000
_MAGIC = b"PFOR0001"
_HEADER = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_TRAILER = struct.Struct("<QQQ8s")  # blocks, documents, ids, magic
FILES = "part int, path string, documents long, ids long"


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Pack ids into blocks; also each block's length in bytes. The last block is padded."""
    count = -(-len(ids) // BLOCK)
    rows = np.pad(ids.astype(np.uint32), (0, count * BLOCK - len(ids)), mode="edge").reshape(count, BLOCK)
    least = rows.min(axis=1)
    rest = rows - least[:, None]
    kth = int(BLOCK * PACKED_SHARE)
    width = np.frexp(np.partition(rest, kth, axis=1)[:, kth].astype(np.float64))[1].astype(np.uint8)
    over = (rest.astype(np.uint64) >> width[:, None]) > 0
    exceptions = over.sum(axis=1)
    head, packed = _HEADER.itemsize, width.astype(np.int64) * (BLOCK // 8)
    sizes = head + packed + exceptions * 5
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    headers = np.zeros(count, _HEADER)
    headers["least"], headers["width"], headers["exceptions"] = least, width, exceptions
    out[starts[:, None] + np.arange(head)] = headers.view(np.uint8).reshape(count, head)
    for w in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == w)
        low, bits = rest[at], np.empty((len(at), BLOCK, w), np.uint8)
        for b in range(w):
            bits[:, :, b] = (low >> b) & 1
        out[(starts[at] + head)[:, None] + np.arange(w * BLOCK // 8)] = np.packbits(
            bits.reshape(len(at), -1), axis=1, bitorder="little"
        )
    block, place = np.nonzero(over)
    if len(block):
        nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        base = (starts + head + packed)[block]
        out[base + nth] = place
        values = rest[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
        out[(base + exceptions[block] + nth * 4)[:, None] + np.arange(4)] = values
    return out.tobytes(), sizes


def unpack(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks, with the last block's padding."""
    raw, count, head = np.frombuffer(data, np.uint8), len(sizes), _HEADER.itemsize
    starts = np.cumsum(sizes) - sizes
    headers = np.ascontiguousarray(raw[starts[:, None] + np.arange(head)]).view(_HEADER).reshape(count)
    width, exceptions = headers["width"], headers["exceptions"].astype(np.int64)
    rest = np.zeros((count, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == w)
        packed = raw[(starts[at] + head)[:, None] + np.arange(w * BLOCK // 8)]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(at), BLOCK, w)
        low = np.zeros((len(at), BLOCK), np.uint32)
        for b in range(w):
            low |= bits[:, :, b].astype(np.uint32) << b
        rest[at] = low
    block = np.repeat(np.arange(count), exceptions)
    if len(block):
        nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        base = (starts + head + width.astype(np.int64) * (BLOCK // 8))[block]
        values = raw[(base + exceptions[block] + nth * 4)[:, None] + np.arange(4)]
        rest[block, raw[base + nth]] = np.ascontiguousarray(values).view("<u4").reshape(-1)
    return (rest + headers["least"][:, None]).reshape(-1)


# White space as the vocabulary's split pattern sees it.
_WHITE = "\t-\r \x85\xa0  -     　"
_CHUNKS = re.compile(f"[{_WHITE}]?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])")
_RUNS = re.compile(r"\s\s(?:\s|\Z)|\s\Z")
_TAIL = ".,;:!?|"
# Stand before what has no space before it while a text is cut: its first word, and marks after a word.
_START, _JOINED = "\x01", "\x02"


class WordTokenizer:
    """Encodes whole texts with the tokenizers library, remembering words.

    The vocabulary's split pattern never joins a word to the white space after
    it, so a text may be cut before white space that starts a run or ends one.
    With ``plain_names``, the names of special tokens in a text are ordinary
    text; otherwise they are encoded as these tokens.
    """

    def __init__(self, vocabulary: bytes, kept_words: int = KEPT_WORDS, plain_names: bool = True):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = plain_names
        names = [] if plain_names else [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Texts that can't be cut at single spaces alone: with special tokens, or with our own marks.
        self.uncut = re.compile("|".join(map(re.escape, [_START, _JOINED, *names])))
        self.named = re.compile("|".join(map(re.escape, names))) if names else None
        self.words = Remembered(self._encode_word, kept_words // 10)
        self.parts = Remembered(self._encode_part, kept_words)
        self.spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.model = self.tokenizer.model

    def _encode_word(self, word: str) -> bytes:
        core = word.rstrip(_TAIL)
        if core != word and core[-1:].isalnum():  # letters and digits never join the marks after them
            return self.words[core] + self.words[word[len(core) :]]
        if word[word[:1] == " " :].isalpha():  # one unit of the split pattern: no need to split it again
            return array("i", [t.id for t in self.model.tokenize(self.spelled(word)[0][0])]).tobytes()
        return array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers in the machine's byte order."""
        if not text:
            return b""
        if self.named and self.named.search(text):
            return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if _RUNS.search(text):
            chunks = _CHUNKS.findall(text)
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
            chunks = [first, *[w if w[:1] == "\n" else " " + w for w in rest]]
        return b"".join(map(self.words.__getitem__, chunks))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` for each text; most texts are cut and put together as one batch."""
        simple = [bool(t) and not _RUNS.search(t) and not self.uncut.search(t) for t in texts]
        lines = pa.array([_START + t.replace("\n", " \n") for t, s in zip(texts, simple) if s], pa.string())
        # Marks after a letter or digit never join it, so words are remembered without them.
        lines = pc.replace_substring_regex(lines, rf"([\pL\pN])([{_TAIL}]+)( |$)", rf"\1 {_JOINED}\2\3")
        found = iter(encode_words(lines, self.parts.__getitem__))
        return [next(found) if s else self.encode(t) for t, s in zip(texts, simple)]

    def _encode_part(self, part: str) -> bytes:
        """What stands between two spaces, with the white space before it."""
        if part[:1] in (_START, _JOINED):
            return self._encode_word(part[1:]) if len(part) > 1 else b""
        return self._encode_word(part if part[:1] == "\n" else " " + part)


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: bytes) -> WordTokenizer:
    return WordTokenizer(vocabulary, plain_names=False)


def _file_system(folder: str):
    """The file system and path of a folder given as a path or a URI, with the schemes that Spark uses."""
    from pyarrow import fs

    if re.match(r"\w+:", folder):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", folder)))
    return fs.LocalFileSystem(), folder


class _Writer:
    """One file of blocks, written as documents arrive."""

    def __init__(self, folder: str, part: int):
        import uuid

        self.system, root = _file_system(folder)
        self.system.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.pfor"
        self.path = f"{folder.rstrip('/')}/{name}"
        self.out = self.system.open_output_stream(f"{root}/{name}")
        self.waiting, self.held, self.sizes = [], 0, []
        self.doc_ids, self.lengths = array("q"), array("q")

    def add(self, doc_id: int, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids) // 4
        if self.held >= STEP_BLOCKS * BLOCK:
            self._write(self.held // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<i4")
        step = STEP_BLOCKS * BLOCK
        for i in range(0, count, step):
            data, sizes = pack(ids[i : min(i + step, count)])
            self.out.write(data)
            self.sizes.append(sizes)
        self.waiting, self.held = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> tuple[str, int, int]:
        if self.held:
            self._write(self.held)
        sizes = np.concatenate([np.zeros(0, np.int64), *self.sizes])
        starts, total = np.cumsum(sizes) - sizes, sum(self.lengths)
        for part in (starts.astype("<u8"), np.array([sizes.sum()], "<u8")):
            self.out.write(part.tobytes())
        self.out.write(np.array(self.doc_ids, "<i8").tobytes())
        self.out.write(np.array(self.lengths, "<i8").tobytes())
        self.out.write(_TRAILER.pack(len(sizes), len(self.doc_ids), total, _MAGIC))
        self.out.close()
        return self.path, len(self.doc_ids), total


class BlockFile:
    """Reads a file of blocks; any block can be read alone."""

    def __init__(self, path: str):
        system, name = _file_system(path)
        self.file = system.open_input_file(name)
        end = self.file.size() - _TRAILER.size
        blocks, documents, self.total, magic = _TRAILER.unpack(self.file.read_at(_TRAILER.size, end))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a block file")
        index = self.file.read_at(8 * (blocks + 1 + 2 * documents), end - 8 * (blocks + 1 + 2 * documents))
        self.starts = np.frombuffer(index, "<i8", blocks + 1)
        self.doc_ids = np.frombuffer(index, "<i8", documents, 8 * (blocks + 1))
        self.lengths = np.frombuffer(index, "<i8", documents, 8 * (blocks + 1 + documents))

    def blocks(self, first: int, last: int) -> np.ndarray:
        """Ids of blocks ``first`` to ``last`` (exclusive)."""
        begin, end = int(self.starts[first]), int(self.starts[last])
        ids = unpack(self.file.read_at(end - begin, begin), np.diff(self.starts[first : last + 1]))
        return ids[: self.total - first * BLOCK]

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Documents in runs of about ``STEP_BLOCKS`` blocks: doc ids, lengths, ids of all of them."""
        ends, first = np.cumsum(self.lengths), 0
        while first < len(ends):
            begin = int(ends[first] - self.lengths[first])
            last = max(first + 1, int(np.searchsorted(ends, begin + STEP_BLOCKS * BLOCK, "right")))
            start = begin // BLOCK
            ids = self.blocks(start, -(-int(ends[last - 1]) // BLOCK))
            yield self.doc_ids[first:last], self.lengths[first:last], ids[begin - start * BLOCK :][: int(ends[last - 1]) - begin]
            first = last


def write(docs: DataFrame, vocabulary_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into block files; returns the table of files in order.

    Rows go to files by ``doc_id``, nulls first, so the files in order hold the
    whole corpus in ascending order; rows that share a ``doc_id`` stay together
    and are ordered by text. A null ``doc_id`` is stored as -2**63. Null texts
    count as empty: the end id alone. Every row is written, repeated or not.
    Names of special tokens in a text become these tokens, as the library has it.
    """
    spark = prepare(docs.sparkSession)
    folder = out_dir or new_run_dir(spark, "token_blocks")
    vocabulary = spark.sparkContext.broadcast(vocabulary_bytes(vocabulary_path, VOCABULARY_FILE))
    end = array("i", [END_ID]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, writer, part = _tokenizer(vocabulary.value), None, TaskContext.get().partitionId()
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode_all(texts_of(batch))):
                writer = writer or _Writer(folder, part)
                writer.add(-(2**63) if doc_id is None else doc_id, ids + end)
        if writer:
            path, documents, ids = writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [path], "documents": [documents], "ids": [ids]}
            )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return materialize(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, FILES), "token_files")


def read(files: DataFrame, summary: Callable | None = None, column: str = "ids array<int>") -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (ids of all earlier documents), ``n_tokens`` and ``ids``.

    ``summary`` replaces the last column: a function from one document's ids to
    a value, with ``column`` naming and typing it. Only the table of files, one
    row for each, is ordered in one place.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))
    schema = f"doc_id long, start long, n_tokens long, {column}"
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                for doc_ids, lengths, ids in BlockFile(path).documents():
                    ends = np.cumsum(lengths)
                    if summary:
                        last = pa.array([summary(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist())])
                    else:
                        last = lists_of(ids.astype("<i4").tobytes(), lengths.tolist(), 4, pa.int32())
                    absent = doc_ids == -(2**63)
                    columns = [pa.array(doc_ids, mask=absent), pa.array(start + ends - lengths), pa.array(lengths), last]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    start += int(ends[-1])

    count = max(1, files.count())
    return placed.repartition(count).mapInArrow(run, schema)
