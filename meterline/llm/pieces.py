"""Exact merge-type SentencePiece encoding by backtracking, and decoding.

The library builds a text's pieces by merging neighbours in order of score.
The same pieces are found here left to right. An Aho-Corasick automaton gives
the longest piece that starts at each position. A piece may follow another
only if merging their joined characters anew would leave both as they are;
that is decided by undoing the merges of both sides from the latest back and
looking for an earlier merge across the border. When nothing fits, the last
piece is taken back and its end position marked as failed in a bitfield, so no
position is tried twice.

No piece crosses the start of a run of spaces, so each word is encoded on its
own and remembered. Words with a run of several spaces are merged directly:
pieces of spaces share one score, and equal scores make the pairwise test
incomplete. Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heappop, heappush

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import Remembered, encode_words, lists_of, map_rows, texts_of, vocabulary_bytes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
KEPT_WORDS = 250_000
KEPT_PAIRS = 150_000
_NEVER = float("inf")
_CHUNKS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_NORMAL, _BYTE = 1, 6
_MARKS = ".,;:!?|"
# Marks the first word of a line while a text is cut; texts that hold it, or runs of spaces
# (one stands before every text), are cut otherwise.
_LINE = "\x01"
_UNCUT = re.compile(f"^ |  |[{SPACE}{_LINE}]")


class PieceEncoder:
    """Encodes words with a merge-type SentencePiece model (identity normalisation)."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            raise ValueError("only merge-type models that leave the text as it is are supported")
        self.dummy_prefix = spec.add_dummy_prefix
        self.ids, self.rank, self.bytes = {}, {}, [0] * 256
        for i, piece in enumerate(proto.pieces):
            if piece.type == _NORMAL:
                self.ids[piece.piece] = i
                # Merges run from the highest score down; single characters exist from the start.
                self.rank[piece.piece] = -piece.score if len(piece.piece) > 1 else -_NEVER
            elif piece.type == _BYTE:
                self.bytes[int(piece.piece[3:5], 16)] = i
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces with a space inside are not supported")
        self.halves = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            merged, halves = self._merge(piece)
            if len(merged) == 1:  # others can never come out of merging
                self.halves[piece] = halves
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = {piece: self._longest_inside(piece) for piece in self.halves}
        self.longest = max(map(len, self.halves))
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.pairs = Remembered(lambda pair: self._fits(*pair), KEPT_PAIRS)

    def _longest_inside(self, piece: str) -> str | None:
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.halves), None)

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Merge a text directly, the best pair first; also the two halves of the last merge."""
        parts, halves, size = list(text), None, len(text)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        rank, queue = self.rank, []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < size and (found := parts[i] + parts[after[i]]) in rank:
                heappush(queue, (rank[found], i, found))

        for i in range(size):
            offer(i)
        while queue:
            _, i, found = heappop(queue)
            j = after[i]
            if not parts[i] or j == size or parts[i] + parts[j] != found:
                continue  # one of the two has been merged since
            halves = parts[i], parts[j]
            parts[i], parts[j], after[i] = found, "", after[j]
            if after[i] < size:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [part for part in parts if part], halves

    def _fits(self, left: str, right: str) -> bool:
        """True if merging ``left + right`` anew gives these two pieces."""
        rank, x, y, x_until, y_until = self.rank, left, right, _NEVER, _NEVER
        while True:
            across = rank.get(x + y, _NEVER)
            # At equal rank the merge further left comes first.
            if across < x_until and across <= y_until:
                return False
            if len(x) == 1 and len(y) == 1:
                return True
            if rank[x] > rank[y]:
                x_until, x = rank[x], self.halves[x][1]
            else:
                y_until, y = rank[y], self.halves[y][0]

    def _known(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        pairs, find = self.pairs, self.automaton.iter_long
        matches = [piece for _, piece in find(text)]
        fits = [True, *map(pairs.__getitem__, zip(matches, matches[1:]))]
        if all(fits):
            return matches
        # Longest matches are right as far as neighbours fit; search on from there.
        first = fits.index(False)
        pieces, piece = matches[:first], matches[first]
        size, pos = len(text), sum(map(len, pieces))
        failed = bytearray(size // 8 + 1)  # bit p: no way on from position p
        while True:
            end = pos + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (not pieces or pairs[pieces[-1], piece]):
                pieces.append(piece)
                if end == size:
                    return pieces
                pos, piece = end, next(find(text[end : end + self.longest]))[1]
            elif self.shorter[piece]:
                piece = self.shorter[piece]
            else:
                failed[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)

    def encode_word(self, text: str) -> list[int]:
        """Ids of a text that starts a word, with spaces already written as their mark."""
        ids = self.ids
        if SPACE * 2 not in text and self.characters.issuperset(text):
            return [ids[piece] for piece in self._known(text)]
        pieces = []
        if SPACE * 2 in text:
            pieces = self._merge(text)[0]
        else:
            for known, run in _runs(text, self.characters):
                pieces += self._known(run) if known else run
        out = []
        for piece in pieces:
            if piece in ids:
                out.append(ids[piece])
            else:
                out += [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        return out


def _runs(text: str, known) -> list[tuple[bool, str]]:
    """Cut a text into runs of characters inside and outside ``known``."""
    out, start = [], 0
    for i in range(1, len(text) + 1):
        if i == len(text) or (text[i] in known) != (text[start] in known):
            out.append((text[start] in known, text[start:i]))
            start = i
    return out


class TextEncoder:
    """Encodes whole texts word by word."""

    def __init__(self, model: bytes, kept_words: int = KEPT_WORDS):
        self.pieces = PieceEncoder(model)
        self.words = Remembered(self._encode_word, kept_words // 10)
        self.parts = Remembered(self._encode_part, kept_words)
        self.neighbours = {pair for piece in self.pieces.ids for pair in zip(piece, piece[1:])}
        # A line end never joins other characters in this vocabulary, so lines are cut apart too.
        self.cut_lines = not any("\n" in piece and len(piece) > 1 for piece in self.pieces.ids)
        # Nor do letters and digits join the marks after them.
        self.cut_marks = not any(b in _MARKS and (a.isalpha() or a.isdecimal()) for a, b in self.neighbours)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word, cut where no piece holds the two characters side by side."""
        near = self.neighbours
        if not near.issuperset(zip(word, word[1:])):
            cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in near]
            return b"".join([self.words[word[i:j]] for i, j in zip([0, *cuts], [*cuts, len(word)])])
        return array("i", self.pieces.encode_word(word)).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers in the machine's byte order."""
        if not text:
            return b""
        text = text.replace(" ", SPACE)
        if self.pieces.dummy_prefix:
            text = SPACE + text
        if self.cut_lines:
            return self.words["\n"].join(
                [b"".join(map(self.words.__getitem__, self._words(line))) for line in text.split("\n")]
            )
        return b"".join(map(self.words.__getitem__, self._words(text)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` for each text; texts without runs of spaces are cut and put together as one batch."""
        simple = [bool(t) and self.cut_lines and self.pieces.dummy_prefix and not _UNCUT.search(t) for t in texts]
        lines = pa.array([t.replace("\n", f" \n {_LINE}") for t, s in zip(texts, simple) if s], pa.string())
        if self.cut_marks:  # words are remembered without the marks after them
            lines = pc.replace_substring_regex(lines, rf"([\pL\p{{Nd}}])([{_MARKS}]+)( |$)", rf"\1 {_LINE}\2\3")
        found = iter(encode_words(lines, self.parts.__getitem__))
        return [next(found) if s else self.encode(t) for t, s in zip(texts, simple)]

    def _encode_part(self, part: str) -> bytes:
        """What stands between two spaces: a line end, a word after a space, or, with the mark, what has no space before it."""
        if part[:1] == _LINE:
            return self._encode_word(part[1:]) if len(part) > 1 else b""
        return self._encode_word(part if part == "\n" else SPACE + part)

    @staticmethod
    def _words(line: str) -> list[str]:
        """Cut before every run of spaces."""
        if SPACE * 2 in line:
            return _CHUNKS.findall(line)
        first, *rest = line.split(SPACE)
        return [first, *[SPACE + w for w in rest]]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> TextEncoder:
    return TextEncoder(model)


@lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _encoding(model: bytes) -> Callable[[pa.RecordBatch], list]:
    encoder = _encoder(model)

    def work(batch):
        encoded = encoder.encode_all(texts_of(batch))
        return [batch.column("doc_id"), lists_of(b"".join(encoded), [len(e) // 4 for e in encoded], 4, pa.int32())]

    return work


def _decoding(model: bytes) -> Callable[[pa.Array], pa.Array]:
    processor = _processor(model)

    def text(ids: pa.ListScalar) -> str:
        return processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid else ""

    return lambda lists: pa.array(map(text, lists), pa.string())


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Each document's ids: ``doc_id``, ``ids`` (without begin or end ids).

    One row per input row, repeated or not. Null and empty texts have no ids.
    Other columns are not carried. No shuffle: texts are encoded where they are
    read, and only the vocabulary and a bounded word memory stay in a worker.
    """
    model = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(model_path, MODEL_FILE))
    start = lambda: _encoding(model.value)
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``text``, the library's decoding of ``ids``, to ``doc_id`` and ``ids``; null ids count as none."""
    model = encoded.sparkSession.sparkContext.broadcast(vocabulary_bytes(model_path, MODEL_FILE))

    def start():
        decoded = _decoding(model.value)
        return lambda batch: [*batch.columns, decoded(batch.column("ids"))]

    return map_rows(encoded.select("doc_id", "ids"), start, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``decode(encode(docs))`` in one pass.

    The ids go from one step to the other inside a worker, so a task keeps one
    Python process instead of two.
    """
    model = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(model_path, MODEL_FILE))

    def start():
        encoded, decoded = _encoding(model.value), _decoding(model.value)

        def work(batch):
            doc_ids, ids = encoded(batch)
            return [doc_ids, ids, decoded(ids)]

        return work

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, ids array<int>, text string")
