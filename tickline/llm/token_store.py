"""Token ids in compressed blocks with an index for reading single documents.

Layout of a store, below one folder that all machines reach:

* ``blocks``: Parquet rows of consecutive documents.  ``payload`` holds one
  zstandard frame per document, ``frame_ends`` where each frame ends, and
  ``dictionary`` the SHA-256 of the dictionary that all frames share.  Blocks
  are in ascending order of doc_id within and across files.
* ``dictionary``: one row with that hash and the dictionary itself.

Documents are mostly short, so each alone would compress badly; the shared
dictionary, trained on serialized id arrays, makes up for that, and a reader
decompresses only the frames it wants.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickline.llm import text as T
from tickline.session import scratch_path

END_ID = 2
TRAINING_DOCUMENTS = 400
DICTIONARY_BYTES = 64 << 10
BLOCK_DOCUMENTS = 512
#: A worker remembers the ids of so many different words, then starts anew.
CACHED_WORDS = 2_000_000

_BLOCKS = (
    "part int, block int, part_start long, doc_ids array<long>, n_tokens array<int>, frame_ends array<int>, id_bytes int, dictionary string, payload binary"
)


class WordEncoder:
    """Encode whole texts with a word-wise tokenizer, meeting each distinct word once.

    The tokenizer never merges across white space, nor between a letter and
    ASCII punctuation other than an apostrophe, so texts are cut there and
    the ids of the parts are put end to end.  Texts that contain a special
    token's own string are encoded uncut.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.folds = all(self.tokenizer.encode(c).ids == self.tokenizer.encode(c.lower()).ids for c in ascii_uppercase)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, self.id_type), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode words not met before; ``hashes``, in ascending order, are theirs."""
        found = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        owner = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        ends = np.searchsorted(owner, np.arange(len(words)), side="right")
        place = np.searchsorted(self.hashes, hashes)
        self.numbers = np.insert(self.numbers, place, len(self.hashes) + np.arange(len(words)))
        self.hashes = np.insert(self.hashes, place, hashes)
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.ids = np.concatenate([self.ids, np.array(found.ids, self.id_type)])

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.arange(len(hashes))
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[place] != hashes)

    def encode(self, piece: T.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a piece end to end, and where each row's begin (one more than rows)."""
        data = piece.data.tobytes()
        if any(s in data for s in self.specials):
            rows = [np.array(self.tokenizer.encode(data[a:b].decode(), add_special_tokens=False).ids, self.id_type) for a, b in zip(piece.offsets[:-1], piece.offsets[1:], strict=True)]
            return np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        parts = _parts(piece)
        hashes, example, which = np.unique(T.Hasher(piece.data, fold_case=self.folds).spans(parts.starts, parts.ends), return_index=True, return_inverse=True)
        new = self._missing(hashes)
        if len(self.hashes) + len(new) > CACHED_WORDS:
            self._forget()
            new = np.arange(len(hashes))
        if len(new):
            self._learn(hashes[new], [data[a:b] for a, b in zip(parts.starts[example[new]].tolist(), parts.ends[example[new]].tolist(), strict=True)])
        number = self.numbers[np.searchsorted(self.hashes, hashes)][which]
        low, size = self.starts[number], self.starts[number + 1] - self.starts[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.arange(ends[-1]) + np.repeat(low - ends[:-1], size)], ends[parts.first]


_BREAK, _OTHER, _LETTER, _PUNCTUATION = range(4)
_KINDS = np.full(256, _OTHER, np.int8)
for _kind, _ranges in {
    _BREAK: [(0x20, 0x20), (0x0A, 0x0A)],
    _LETTER: [(0x41, 0x5A), (0x61, 0x7A)],
    _PUNCTUATION: [(0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)],
}.items():
    _KINDS[T.byte_class(*_ranges)] = _kind


def _parts(piece: T.Texts) -> T.Words:
    """Parts of texts that the tokenizer treats independently of each other."""
    data = piece.data
    kind = _KINDS[data]
    # Latin letters of two bytes, U+00C0 to U+023F but for the two signs among them
    lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC8))
    lead = lead[(data[lead] != 0xC3) | (data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    cut = np.ones(len(data) + 1, bool)
    if len(data) > 1:
        a, b = kind[:-1], kind[1:]
        cut[1:-1] = (a != b) & ((a == _BREAK) | (b == _BREAK) | (a + b == _LETTER + _PUNCTUATION))
    cut[piece.offsets] = True
    edges = np.flatnonzero(cut)
    if not len(data):
        return T.Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(piece.offsets), np.int64))
    full = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][full], edges[1:][full]
    return T.Words(starts, ends, np.searchsorted(starts, piece.offsets))


_encoders: dict[str, WordEncoder] = {}


def _encoder(name: str) -> WordEncoder:
    """This worker's encoder, from the file that Spark sent to its machine."""
    if name not in _encoders:
        _encoders[name] = WordEncoder(SparkFiles.get(name))
    return _encoders[name]


def _dictionary(docs: DataFrame, name: str, n_documents: int) -> bytes:
    """A dictionary trained on the ids of about ``n_documents`` documents; empty if there is too little to learn."""
    total = max(docs.select("doc_id").count(), 1)
    share = int(min(1.0, n_documents / total) * 1_000_003)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= share)

    def serialize(piece: T.Texts) -> list:
        ids, first = _encoder(name).encode(piece)
        return [[ids[a:b][:8192].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]]

    rows = [r[0] for r in T.with_columns(sample, serialize, "ids binary", keep=[]).collect() if r[0]]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(sum(map(len, rows)) // 8, 256)), sorted(map(bytes, rows)), k=1000, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, *, end_id: int = END_ID, training_documents: int = TRAINING_DOCUMENTS) -> None:
    """Encode ``docs`` (doc_id, text) and write them to a new store at ``path``.

    ``tokenizer`` is the path of a tokenizers file whose tokens don't span
    white space.  ``end_id`` follows each document's ids.  A null or empty
    text has that id alone.  Rows with equal doc_id are all kept, in order of
    their text; a null doc_id comes first.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = _dictionary(docs, name, training_documents)
    key = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(key, bytearray(dictionary))], "dictionary string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        press = zstandard.ZstdCompressor(level=3, write_content_size=True, write_checksum=False, **_compression(dictionary))
        part, block, start = TaskContext.get().partitionId(), 0, 0
        for piece in T.pieces(batches, most_rows=BLOCK_DOCUMENTS):
            ids, first = encoder.encode(piece)
            frames = [press.compress(np.append(ids[a:b], np.array(end_id, ids.dtype)).tobytes()) for a, b in zip(first[:-1], first[1:], strict=True)]
            sizes = np.diff(first) + 1
            row = (part, block, start, piece.rows.column(0).to_pylist(), sizes, np.cumsum([len(f) for f in frames]), ids.dtype.itemsize, key, b"".join(frames))
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)
            block, start = block + 1, start + int(sizes.sum())

    schema = StructType.fromDDL(_BLOCKS)
    types, names = [to_arrow_type(f.dataType) for f in schema], schema.names
    ordered = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    T.map_texts(ordered, write, schema).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian uint32)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["content"])
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda n, x: n + x)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.join(parts.select("part", before.alias("before")), "part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor(**_compression(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                edges = [0, *row["frame_ends"]]
                frames = [unpress.decompress(row["payload"][a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                ids = [np.frombuffer(f, f"<u{row['id_bytes']}").astype("<u4").tobytes() for f in frames]
                sizes = np.array(row["n_tokens"], np.int64)
                starts = row["before"] + row["part_start"] + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return T.map_texts(placed, read, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, decompressing only its own frame; None if the store lacks it."""
    place = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    end = F.element_at("frame_ends", place)
    start = F.when(place > 1, F.element_at("frame_ends", F.greatest(place - 1, F.lit(1)))).otherwise(0)
    found = spark.read.parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
    row = found.select("id_bytes", F.substring("payload", start + 1, end - start).alias("frame")).first()
    if row is None:
        return None
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["content"])
    return np.frombuffer(zstandard.ZstdDecompressor(**_compression(dictionary)).decompress(bytes(row["frame"])), f"<u{row['id_bytes']}").tolist()


def default_tokenizer() -> str:
    """The word-wise tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def store_and_read(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write a new store below the checkpoint folder and return its documents as read back, with a checksum of their ids."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer or default_tokenizer())
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids begin in the written corpus, how many it has, and their checksum."""
    return store_and_read(spark.read.parquet(f"{root}/documents.parquet"))
