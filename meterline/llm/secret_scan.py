"""Secrets in texts: known forms, and random strings shown by how badly they tokenise.

A byte-pair vocabulary packs several characters of ordinary writing into a
token but hardly more than one of a random string. Long runs of key characters
with few characters per token are therefore reported, unless they have the
form of a digest or an identifier (UUID, number), which are random and public.
Readable text joined to a random string, as in a URL path, does not hide it:
where a run as a whole reads well, every stretch of it is judged too. So is
what a run holds besides known forms.
Known forms (assignments, access keys, long hexadecimal strings) are reported
whatever their ratio.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType

from meterline.llm.batches import map_rows, prepare, release_memory, vocabulary_bytes

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KINDS = ("assign", "access", "hex", "random")
MIN_RANDOM_CHARS = 20
MAX_CHARS_PER_TOKEN = 1.75
# A part beside a random stretch is left out of it only if it reads this well; shorter ones may belong to the secret.
MIN_WORD_CHARS_PER_TOKEN = 3
MASK = "[secret]"

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM_CHARS},}}=*")
_DIGEST = re.compile(r"[0-9a-fA-F]+")
_DIGEST_SIZES = {32, 40, 56, 64, 96, 128}
_IDENTIFIER = re.compile(r"[0-9_-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Identifiers, dates and digests that stand between separators in a run.
_PUBLIC = re.compile(
    r"(?<![A-Za-z0-9+])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9][0-9/_-]{6,}[0-9]|"
    + "|".join(f"[0-9a-fA-F]{{{size}}}" for size in sorted(_DIGEST_SIZES))
    + r")(?![A-Za-z0-9+])"
)
# Words in capitals, as in names of constants, tokenise badly too.
_CAPITALS = re.compile(rf"[A-Z]{{0,{MIN_RANDOM_CHARS - 1}}}(?:[/_-][A-Z]{{0,{MIN_RANDOM_CHARS - 1}}})+")
_SEPARATORS = "/_-"
_LAST_PART = re.compile(rf"[^{_SEPARATORS}]*\Z")
_PART = re.compile(rf"[^{_SEPARATORS}]*")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _rests(text: str, runs: list[tuple[int, int]], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of the runs without the known spans and the separator beside each; both lists are in order."""
    i = 0
    for at, end in runs:
        while i < len(known) and known[i][0] < end:
            start, stop = known[i]
            if stop > at:
                yield at, max(at, start - (text[start - 1 : start] in _SEPARATORS))
                at = stop + (text[stop : stop + 1] in _SEPARATORS)
            if stop > end:
                break  # it may reach into the next run
            i += 1
        yield at, end


class Scanner:
    """Finds the spans of secrets in a text."""

    def __init__(self, ranks: bytes):
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.widths = {rank: len(token) for token, rank in merges.items()}
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}).encode_ordinary

    def _random(self, run: str) -> bool:
        if _IDENTIFIER.fullmatch(run) or len(run) in _DIGEST_SIZES and _DIGEST.fullmatch(run):
            return False
        return self._inefficient(run)

    def _inefficient(self, run: str) -> bool:
        return len(run) <= MAX_CHARS_PER_TOKEN * len(self.encode(run))

    def _stretches(self, run: str) -> Iterator[tuple[int, int]]:
        """Start and end of the random strings in a run of key characters: all of it, or stretches inside."""
        if len(run) >= MIN_RANDOM_CHARS and self._random(run):
            yield 0, len(run)
            return
        at = 0
        for start, end in [*(m.span() for m in _PUBLIC.finditer(run)), (len(run), len(run))]:
            if start - at >= MIN_RANDOM_CHARS:
                yield from ((at + a, at + b) for a, b in self._inside(run[at:start]))
            at = end

    def _inside(self, run: str) -> Iterator[tuple[int, int]]:
        """Stretches of a run that tokenise badly, without readable parts at their ends."""
        cuts = [0, *accumulate(self.widths[token] for token in self.encode(run))]
        found = [m.span() for m in _PART.finditer(run) if len(m[0]) >= MIN_RANDOM_CHARS and self._inefficient(m[0])]
        j = 0
        for i, start in enumerate(cuts):  # the shortest window from each token on
            while j < len(cuts) and cuts[j] - start < MIN_RANDOM_CHARS:
                j += 1
            if j == len(cuts):
                break
            if cuts[j] - start <= MAX_CHARS_PER_TOKEN * (j - i):
                found.append((start, cuts[j]))
        done = 0
        for start, end in _merged(found):
            start, end = self._trimmed(run, max(start, done), end)
            if end - start >= MIN_RANDOM_CHARS and not _CAPITALS.fullmatch(run, start, end):
                yield start, end
                done = end

    def _trimmed(self, run: str, start: int, end: int) -> tuple[int, int]:
        """A stretch without the readable parts at its ends; a part cut in two is taken whole if little is missing."""
        word = lambda part: len(part) >= MIN_WORD_CHARS_PER_TOKEN * len(self.encode(part))
        while (cut := _PART.match(run, start, end).end()) < end and word(run[start:cut]):
            start = cut + 1
        while (cut := _LAST_PART.search(run, start, end).start()) > start and word(run[cut:end]):
            end = cut - 1
        before = _LAST_PART.search(run, max(0, start - MIN_RANDOM_CHARS), start).start()
        after = _PART.match(run, end, end + MIN_RANDOM_CHARS).end()
        return (before if start - before < MIN_RANDOM_CHARS else start), (after if after - end < MIN_RANDOM_CHARS else end)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Start, kind (its place in ``KINDS``) and end of every span, in this order; ends are exclusive."""
        found, low = [], text.lower()
        if any(name in low for name in _NAMES):
            found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
        runs = [m.span() for m in _RUN.finditer(text)]
        if runs:  # the other forms lie inside such a run
            found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
            found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
            known = _merged([(a, b) for a, _, b in found])
            for start, end in _rests(text, runs, known):
                found += [(start + a, 3, start + b) for a, b in self._stretches(text[start:end])]
        return sorted(found)


@lru_cache(maxsize=2)
def _scanner(ranks: bytes) -> Scanner:
    return Scanner(ranks)


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span, or group of overlapping spans, replaced by a mark."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Spans of each row: ``doc_id``, ``spans`` (array of kind, start, end in code points).

    Every row gives one row, in place: no shuffle. Null texts count as empty
    and have no spans.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(ranks_path, RANKS_FILE))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def start():
        scanner = _scanner(ranks.value)

        def work(batch):
            found = [
                [{"kind": KINDS[k], "start": i, "end": j} for i, k, j in scanner.spans(t or "")]
                for t in batch.column("text").to_pylist()
            ]
            return [batch.column("doc_id"), pa.array(found, pa.list_(span))]

        return work

    schema = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), start, schema)


def redact(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a mark; rows, other columns and null texts stay.

    Only the text goes to Python. Long texts take time in proportion to their length.
    """
    spark = prepare(docs.sparkSession)
    ranks = spark.sparkContext.broadcast(vocabulary_bytes(ranks_path, RANKS_FILE))

    def mask(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _scanner(ranks.value)
        for some in texts:
            yield pa.array([t and redacted(t, scanner.spans(t)) for t in some.to_pylist()], pa.string())
        release_memory()

    return docs.withColumn("text", F.arrow_udf(mask, "string", ArrowUDFType.SCALAR_ITER)("text"))
