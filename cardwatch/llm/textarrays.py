"""Words, lines and their hashes for whole Arrow batches of texts at once.

Texts are handled as UTF-8 bytes in one NumPy buffer, so a pass over a corpus
costs tens of nanoseconds a byte and no Python object per word. A word is a run
of characters other than space and the controls tab to carriage return; all
those are single bytes in UTF-8, so byte positions suffice.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from cardwatch.session import ship_package

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text handled at once; a single longer text is handled alone.
SLICE_BYTES = 1 << 21

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_HASH_SPAN = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(size, _HASH_SPAN) + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are ordered by start and
    do not overlap. Equal contents have equal hashes wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + _HASH_SPAN, "right")))
        size = int(ends[j - 1]) - low
        up, down = _power_table(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low : low + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


@dataclass
class Texts:
    """Texts of one slice: ``data`` holds their bytes, ``offsets`` their limits."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])

    def spaces(self) -> np.ndarray:
        return _IS_SPACE[self.data]

    def lowered(self, latin: bool = False) -> np.ndarray:
        """The bytes with A-Z made small; with ``latin`` also À-Þ."""
        data = _LOWER[self.data]
        if latin:
            second = np.flatnonzero(data[:-1] == 0xC3) + 1
            second = second[(data[second] <= 0x9E) & (data[second] != 0x97)]
            data[second] += 0x20
        return data

    def words(self, lower: bool = False, latin: bool = False) -> "Spans":
        space = self.spaces()
        edge = np.ones(len(space) + 1, bool)
        edge[1:-1] = space[:-1]
        edge[self.offsets] = True
        starts = np.flatnonzero(edge[:-1] & ~space)
        edge[:-1] = space
        edge[self.offsets] = True
        ends = np.flatnonzero(edge[1:] & ~space) + 1
        return self._spans(starts, ends, self.lowered(latin) if lower else self.data)

    def lines(self) -> "Spans":
        """Parts between newlines, empty ones included, except for empty texts."""
        breaks = self.data == 10
        at = np.flatnonzero(breaks)
        filled = np.flatnonzero(np.diff(self.offsets))
        starts = np.sort(np.concatenate([self.offsets[filled], at + 1]))
        ends = np.sort(np.concatenate([self.offsets[filled + 1], at]))
        owner = np.sort(np.concatenate([filled, np.searchsorted(self.offsets, at, "right") - 1]))
        return Spans(starts, ends, owner, span_hashes(self.data, starts, ends), len(self))

    def _spans(self, starts, ends, data) -> "Spans":
        owner = np.repeat(np.arange(len(self)), np.diff(np.searchsorted(starts, self.offsets)))
        return Spans(starts, ends, owner, span_hashes(data, starts, ends), len(self))


@dataclass
class Spans:
    """Words or lines in order: byte limits, the text they stand in, a hash."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray
    texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.texts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * _U(_BASE) + self.hashes[k : k + n]
        first = np.flatnonzero(self.owner[:n] == self.owner[size - 1 :])
        return first, mix(total[first])


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most`` bytes."""
    texts = batch.column(column).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else [0]
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def release_memory() -> None:
    """Give back what a finished task no longer uses; workers stay on beside later stages."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    # the C library keeps freed memory for itself unless asked; not every one can be asked
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(run: Callable) -> Callable:
    """``run``, a function for mapInArrow, that gives memory back when it has ended and
    so no longer holds its last batch."""
    def whole(batches):
        yield from run(batches)
        release_memory()

    return whole


def map_texts(df: DataFrame, keep: list[str], fields: list[StructField], compute: Callable, text: str = "text",
              most: int = SLICE_BYTES, forget: Callable | None = None) -> DataFrame:
    """Columns ``keep`` of ``df`` and ``fields``, which ``compute`` makes from a
    slice of the text column (an Arrow array to one Arrow array per field).
    ``forget`` is called at a task's end, to drop what ``compute`` remembers."""
    ship_package(df.sparkSession)
    # the text travels under a name of its own, so that keep may name it too
    source = df.select(*keep, df[text].alias("__text"))
    schema = StructType([df.schema[c] for c in keep] + fields)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "__text", most):
                made = compute(part.column("__text"))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *made], names=schema.names)
        if forget:
            forget()

    return source.mapInArrow(releasing(run), schema)
