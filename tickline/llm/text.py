"""Words, hashes and runs over whole columns of text.

Spark hands a task its texts as Arrow batches.  The helpers here treat the
UTF-8 bytes of many texts as one numpy array, so splitting into words and
hashing them costs a few array operations a batch, not a loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 19
BATCH_BYTES = "2m"

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (a bijection), so that any bits of them serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over the 256 byte values, true within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but the space and the ASCII control characters that separate words.
NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every byte of a character beyond ASCII.
WORD_CHARS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, PIECE_BYTES + 1)
            cls.up, cls.down = (
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64))])
                for base in (_MULTIPLIER, _INVERSE)
            )
        return cls.up, cls.down


class Hasher:
    """Hashes of any byte spans of one array, each in constant time."""

    def __init__(self, data: np.ndarray, fold_case: bool = False, seed: int = 0):
        up, self.down = Powers.upto(len(data))
        table = _FOLDED if fold_case else _EXACT
        if seed:
            table = mix(table + np.uint64(seed)) | np.uint64(1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * up[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


class Texts(NamedTuple):
    """Some rows of a batch: their bytes end to end, and where each row's begin (one more than rows)."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most_rows: int = 4096) -> Iterator[Texts]:
    """Cut batches into runs of rows with about ``PIECE_BYTES`` of text, whole texts only.

    A null text counts as empty.  A text beyond that size makes a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        _, index, values = texts.buffers()
        offsets = np.frombuffer(index, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            end = int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1
            end = min(max(end, at + 1), at + most_rows, len(texts))
            yield Texts(batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end


class Words(NamedTuple):
    """Byte spans of words, and the number of the first word of each row (one more than rows)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def runs(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of true values that don't cross the borders in ``offsets``."""
    size = len(inside)
    if not size:
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    breaks = np.ones(size + 1, bool)
    np.not_equal(inside[1:], inside[:-1], out=breaks[1:-1])
    breaks[offsets] = True
    edges = np.flatnonzero(breaks)
    kept = inside[edges[:-1]]
    starts, ends = edges[:-1][kept], edges[1:][kept]
    return Words(starts, ends, np.searchsorted(starts, offsets))


def words(texts: Texts, table: np.ndarray) -> Words:
    """Words of each text: maximal runs of bytes in the class ``table``."""
    return runs(table[texts.data], texts.offsets)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, in order; those that cross a text's end are for the caller to drop."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, length):
        out = out * np.uint64(_MULTIPLIER) + hashes[k : k + count]
    return mix(out)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of values; ``first`` has each group's start and the end of the last."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True at every position that any of the half-open spans covers."""
    edge = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edge[:size]) > 0


def bound_batches(spark: SparkSession) -> None:
    """Let Spark cut the Arrow batches of this session by bytes, so that long texts don't pile up in a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_texts(docs: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with batches bounded in bytes."""
    bound_batches(docs.sparkSession)
    return docs.mapInArrow(function, schema)


def with_columns(
    docs: DataFrame, function: Callable[[Texts], list], added: str, keep: list[str] | None = None, needs: list[str] | None = None
) -> DataFrame:
    """Append the columns that ``function`` makes of each piece of texts.

    ``added`` is the schema of the new columns; they replace columns of the
    same name.  ``keep`` chooses the columns of ``docs`` to carry on (all,
    unless given); text need not be among them.  ``needs`` names further
    columns that ``function`` reads.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            columns = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(function(piece), types, strict=True)]
            yield pa.RecordBatch.from_arrays([piece.rows.column(piece.rows.schema.get_field_index(c)) for c in kept] + columns, kept + new.names)

    wanted = dict.fromkeys([*kept, "text", *(needs or [])])
    return map_texts(docs.select(*wanted), run, StructType([docs.schema[c] for c in kept] + new.fields))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    if len(keys) > 1:
        ranked = keys[order]
        np.equal(ranked[1:], ranked[:-1], out=same[1:-1])
    many, before = np.empty(len(keys), bool), np.empty(len(keys), bool)
    before[order] = same[:-1]
    many[order] = same[:-1] | same[1:]
    return many, before


def nested(first: np.ndarray, columns: dict[str, np.ndarray | pa.Array]) -> pa.Array:
    """An array of structs for each row; ``first`` has where each row's begin (one more than rows)."""
    fields = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(fields, list(columns)))
