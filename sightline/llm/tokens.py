"""Token files: every document's token ids, compressed one by one.

A token file set is a folder with two Parquet tables.  ``dictionary`` has one row:
a zstandard dictionary trained on the serialized ids of a bounded sample of short
documents, and its hash.  ``blocks`` has one row per run of documents: their ids,
token counts, one payload of separately compressed frames, the offset at which
each frame ends, and the hash of the dictionary they need.  Any document can be
read by decompressing its own frame only.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sightline.llm.words import Words, raw_bytes, slices
from sightline.session import scratch_path

END_ID = 0
SAMPLE_DOCUMENTS = 600       # the dictionary is trained on so many documents at most,
SAMPLE_CHARACTERS = 8_000    # and on so many characters of each
DICTIONARY_BYTES = 64_000
BLOCK_BYTES = 4_000_000
CACHED_PIECES = 1_000_000

BLOCK = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("width", pa.int32()), ("dictionary", pa.string()), ("payload", pa.binary()),
])
BLOCK_DDL = ("part int, before bigint, doc_ids array<bigint>, counts array<bigint>, ends array<bigint>, "
             "n_tokens bigint, width int, dictionary string, payload binary")

# Bytes that may end, or begin, a white-space character outside ASCII.
WIDE_SPACE_END = np.isin(np.arange(256), [0x80, 0x81, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89, 0x8A, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
WIDE_SPACE_START = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
ASCII_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21)])


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece of text once.

    Such tokenizers never join text across a single space between two visible
    characters: the space opens the next token.  Texts are cut there, the library
    encodes each new piece, and known pieces are looked up by their 64-bit hash.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.begins = np.zeros(0, np.int64)

    def _learn(self, keys: list[int], pieces: list[str]) -> None:
        ids = [done.ids for done in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        self.known.update(zip(keys, range(len(self.sizes), len(self.sizes) + len(keys))))
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, ids), np.int64, len(ids))])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(ids), np.uint32)])
        self.begins = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts without nulls, and the number of ids of each text."""
        data, offsets = raw_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            solid = ~ASCII_SPACE[data]
            cut[1:-2] = (data[1:-1] == 32) & (solid & ~WIDE_SPACE_END[data])[:-2] & (solid & ~WIDE_SPACE_START[data])[2:]
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        pieces = Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        keys, example, inverse = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PIECES:
            self.clear()
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            text = data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist())
            self._learn([keys[i] for i in new], [text[a:b].decode() for a, b in spans])
        number = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[inverse]
        size = self.sizes[number]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.begins[number] - upto[:-1], size)]
        return ids, np.diff(upto[pieces.first])


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from SAMPLE_DOCUMENTS documents at most, up to SAMPLE_CHARACTERS
    of each; empty when they hold too little text for one."""
    # Few rows beyond the sample pass the first filter, so no task sends a sample of its own.
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52))
    share = min(1.0, 4 * SAMPLE_DOCUMENTS / max(1, docs.count()))
    # Of a long text, a piece from anywhere in it.
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    piece = F.substring(F.col("text"), begin.cast("int"), F.lit(SAMPLE_CHARACTERS))
    few = docs.where(place < int(share * (1 << 52))).where(F.length("text") > 0)
    sample = few.select(place.alias("place"), piece.alias("text")).orderBy("place", "text").limit(SAMPLE_DOCUMENTS)
    texts = pa.array([r.text for r in sample.collect()], pa.string())
    ids, counts = encoder(tokenizer).encode(texts)
    ids = ids.astype(f"<u{encoder(tokenizer).id_bytes}")
    samples = [part.tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])]
    if sum(map(len, samples)) < 16 * 1024:
        return b""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write docs (doc_id, text) as a token file set in ascending doc_id order.

    Null ids come first; rows that share an id follow each other by the hash of
    their text.  A null or empty text has the end id only.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "name string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, own = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=False)
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), BLOCK_BYTES):
                ids, counts = own.encode(texts)
                closed = np.insert(ids, np.cumsum(counts), end_id).astype(f"<u{own.id_bytes}")
                counts = counts + 1
                frames = [press.compress(d.tobytes()) for d in np.split(closed, np.cumsum(counts)[:-1])]
                row = [part, before, batch.column("doc_id").slice(at, len(texts)).to_pylist(), counts.tolist(),
                       np.cumsum([len(f) for f in frames]).tolist(), int(counts.sum()), own.id_bytes, name, b"".join(frames)]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCK)], schema=BLOCK)
                at, before = at + len(texts), before + int(counts.sum())

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, BLOCK_DDL).write.option("compression", "none").parquet(f"{path}/blocks")


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with the number of tokens before each (``start``)."""
    blocks = spark.read.schema(BLOCK_DDL).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    # One row for each task that wrote blocks, whatever the data: small enough to broadcast.
    parts = parts.select("part", earlier.alias("earlier"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("before"))


def documents_of(block: dict, dictionary: bytes) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, tokens before it in the block, ids) of each document of a block."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    press, begin, before = zstandard.ZstdDecompressor(dict_data=shared), 0, 0
    for doc, count, end in zip(block["doc_ids"], block["counts"], block["ends"]):
        ids = np.frombuffer(press.decompress(block["payload"][begin:end]), f"<u{block['width']}")
        yield doc, before, ids
        begin, before = end, before + count


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first().content)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read back from a token file set: where its ids start among all
    ids, how many there are, and the CRC-32 of the ids as 32-bit integers."""
    dictionary = read_dictionary(spark, path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                block = batch.slice(number, 1).to_pylist()[0]
                rows = [(doc, block["start"] + before, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc, before, ids in documents_of(block, dictionary)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_blocks(spark, path).mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write docs as a token file set in the shared folder and return its digests."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_digests(docs.sparkSession, path)


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Token files of the documents table, read back."""
    return encode_documents(spark.read.parquet(f"{path}/documents.parquet"))
