"""Token-id files with keyed access: raw id payloads beside a minimal perfect hash index.

A shard is two files. The payload (``.ids``) holds the token ids of its documents one after another and nothing else, as
little-endian unsigned integers of 16 bits, or of 32 if the vocabulary needs them, so a training job can map it into
memory. The index (``.idx``, NumPy's npz)
finds a document by its key in constant time without storing keys. Keys are hashed to a bit array; those that meet go
on to the next, smaller array until none is left (Limasset et al., 2017). The rank of a key's bit is its slot, which
holds start, length and a fingerprint that exposes keys the shard doesn't have.
"""

from __future__ import annotations

import io
import os
import re
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.files import create_file, new_name, open_file
from cardledger.llm.text import mixed
from cardledger.session import Stages, table_path

END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_PIECES = 400_000
TEXTS_AT_ONCE = 64
WORDS_AT_ONCE = 32
UNCUTTABLE = r"\s\s(?:\s|\Z)"
_WRITTEN = "doc_id bigint, copy bigint, shard string, part int, n_tokens bigint"
_READ = "doc_id bigint, copy bigint, shard string, start bigint, n_tokens bigint, ids_crc32 bigint"


class Encoder:
    """Token ids of texts, remembered by word.

    The byte-level vocabulary cuts a text before each space and line break unless three or more white-space
    characters meet, or two at its end; such texts are encoded in one go. In all others, the pieces between these
    cuts are looked up, and those not seen lately are encoded a few at a time: in a long text, each word takes the
    tokenizer about twice as long. The names of special tokens become these tokens, as the tokenizer does it by default;
    with ``names_are_text`` they are ordinary text.
    """

    def __init__(self, definition: str, names_are_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = names_are_text
        names = [] if names_are_text else [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncuttable = re.compile("|".join([UNCUTTABLE, *names]))
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.first = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # tokens that start with a space or a line break
        self.first[[k for token, k in vocabulary.items() if token[:1] in ("\u0120", "\u010a")]] = True
        self.together = 1 if any(" " in name for name in names) else WORDS_AT_ONCE  # two words could form such a name
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> np.ndarray:
        """The ids of all ``texts``, one after another."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(x.ids for x in found), dtype=self.type)

    def _whole(self, text: str) -> bytes:
        return self._ids([text]).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces; one that starts with a line break has no space before it."""
        plain, texts = [], []
        for piece in pieces:
            word = piece.removeprefix("\n")
            text = piece if piece[:1] == "\n" else f" {piece}"
            if piece in self.older:
                self.recent[piece] = self.older[piece]
            elif word and not word[0].isspace() and not word[-1].isspace():
                plain.append(piece)
                texts.append(text)
            else:
                self.recent[piece] = self._whole(text)
        ids = self._ids(["".join(texts[k:k + self.together]) for k in range(0, len(texts), self.together)])
        edges = [*(np.flatnonzero(self.first[ids]) * ids.itemsize).tolist(), ids.nbytes]
        data = ids.tobytes()
        for piece, a, b in zip(plain, edges[:-1], edges[1:], strict=True):
            self.recent[piece] = data[a:b]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as bytes of ``type``."""
        out = []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            group = texts[first:first + TEXTS_AT_ONCE]
            cut = [None if self.uncuttable.search(x) else x.replace("\n", " \n").split(" ")[1:] for x in map("\n{}".format, group)]
            if len(self.recent) > CACHED_PIECES:
                self.recent, self.older = {}, self.recent
            self._learn(list(set().union(*filter(None, cut)).difference(self.recent)))
            out += [self._whole(x) if pieces is None else b"".join(map(self.recent.__getitem__, pieces))[self.type.itemsize:]
                    for x, pieces in zip(group, cut)]
        return out

    def forget(self) -> None:
        """Free the remembered words, which can take more memory than the tokenizer itself."""
        self.recent, self.older = {}, {}


@cache
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def document_keys(doc_ids: pa.Array, copies: np.ndarray) -> np.ndarray:
    """64-bit keys of documents; ``copies`` tells rows with the same id apart, a null id being an id of its own."""
    copies = np.asarray(copies).astype(np.uint64)
    ids = np.asarray(doc_ids.fill_null(0)).astype(np.int64).view(np.uint64)
    return np.where(np.asarray(doc_ids.is_null()), mixed(~copies), mixed(mixed(ids) + copies))


class PerfectIndex:
    """Slots 0 to n - 1 for n different keys."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate(([0], np.cumsum(sizes)))
        self.ranks = np.concatenate(([0], np.cumsum(np.unpackbits(bits, count=int(self.starts[-1])))))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectIndex:
        sizes, arrays = [], []
        while len(keys):
            size = 2 * len(keys)
            places = cls._places(keys, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            arrays.append(alone)
            keys = keys[~alone[places]]
        bits = np.packbits(np.concatenate(arrays)) if arrays else np.zeros(0, np.uint8)
        return cls(np.array(sizes, dtype=np.int64), bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slots of keys; keys that the index doesn't have get any slot or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            places = self.starts[level] + self._places(keys[left], level, size)
            hit = (self.bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
            out[left[hit]] = self.ranks[places[hit]]
            left = left[~hit]
        return out


def _index_bytes(width: int, keys: np.ndarray, lengths: np.ndarray) -> bytes:
    index = PerfectIndex.of(keys)
    slots = index.slots(keys)
    columns = {"starts": np.cumsum(lengths) - lengths, "lengths": lengths, "prints": mixed(~keys).astype(np.uint32)}
    held = {name: np.empty_like(values) for name, values in columns.items()}
    for name, values in columns.items():
        held[name][slots] = values
    out = io.BytesIO()
    np.savez(out, width=width, sizes=index.sizes, bits=index.bits, **held)
    return out.getvalue()


class Shard:
    """One written shard, open for lookups by key."""

    def __init__(self, path: str):
        self.path = path
        with open_file(f"{path}.idx") as stream:
            held = np.load(io.BytesIO(stream.read()))
            self.index = PerfectIndex(held["sizes"], held["bits"])
            self.starts, self.lengths, self.prints = held["starts"], held["lengths"], held["prints"]
            self.type = np.dtype(f"<u{int(held['width'])}")
        self.payload = open_file(f"{path}.ids")

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length in ids of each key's document; fails for a key that the shard doesn't have."""
        slots = self.index.slots(keys)
        if (slots < 0).any() or (self.prints[slots] != mixed(~keys).astype(np.uint32)).any():
            raise KeyError(f"{self.path} lacks a document that was asked for")
        return self.starts[slots], self.lengths[slots]

    def ids(self, start: int, length: int) -> np.ndarray:
        self.payload.seek(self.type.itemsize * start)
        return np.frombuffer(self.payload.read(self.type.itemsize * length), dtype=self.type)


def write_token_files(docs: DataFrame, definition: str, folder: str, stage: Stages, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts and write them in ascending order of ``doc_id``, a shard for each range of ids.

    ``definition`` is the tokenizer's JSON text. Returns ``doc_id, copy, shard, part, n_tokens`` for each row of
    ``docs``. A null text has no ids but ``end_id``. Null ids come first; rows with the same id follow one another,
    and ``copy`` numbers them within their shard.
    """
    def write(batches):
        part = TaskContext.get().partitionId()
        shard, payload, written, last, copy = new_name(folder), None, [], object(), 0
        for batch in batches:
            payload = payload or create_file(f"{shard}.ids")
            copies, lengths = [], []
            kind = encoder(definition).type
            end = np.array([end_id], dtype=kind).tobytes()
            texts = encoder(definition).encode(batch.column("text").fill_null("").to_pylist())
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), texts):
                copy = copy + 1 if doc_id == last else 0
                last = doc_id
                payload.write(data)
                payload.write(end)
                copies.append(copy)
                lengths.append(len(data) // kind.itemsize + 1)
            written.append((document_keys(batch.column("doc_id"), copies), np.array(lengths)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(copies, pa.int64()), pa.array([shard] * len(copies), pa.string()),
                 pa.array([part] * len(copies), pa.int32()), pa.array(lengths, pa.int64())],
                names=["doc_id", "copy", "shard", "part", "n_tokens"])
        if payload:
            payload.close()
            encoder(definition).forget()  # the process goes on to other tasks
            with create_file(f"{shard}.idx") as stream:
                stream.write(_index_bytes(kind.itemsize, *(np.concatenate(x) for x in zip(*written))))

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                           F.monotonically_increasing_id().alias("row"))  # splits the rows of a very frequent id
               .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row"))
    return stage(ordered.select("doc_id", "text").mapInArrow(write, _WRITTEN), "shards")


def read_token_files(written: DataFrame) -> DataFrame:
    """Look up each of ``doc_id, copy, shard`` in its shard: ``start`` and ``n_tokens`` there, and ``ids_crc32``.

    That is the CRC-32 of the ids as little-endian unsigned 32-bit integers, whatever their width in the file.
    """
    def read(batches):
        shard = None
        for batch in batches:
            paths = batch.column("shard").to_pylist()
            keys = document_keys(batch.column("doc_id"), batch.column("copy"))
            starts, lengths, sums = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64), []
            edges = [0, *(k for k in range(1, len(paths)) if paths[k] != paths[k - 1]), len(paths)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if shard is None or shard.path != paths[a]:
                    shard = Shard(paths[a])
                starts[a:b], lengths[a:b] = shard.locate(keys[a:b])
                sums += [zlib.crc32(shard.ids(*x).astype("<u4").tobytes()) for x in zip(starts[a:b].tolist(), lengths[a:b].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "copy", "shard")), pa.array(starts), pa.array(lengths),
                 pa.array(sums, pa.int64())], names=["doc_id", "copy", "shard", "start", "n_tokens", "ids_crc32"])

    return written.select("doc_id", "copy", "shard").mapInArrow(read, _READ)


def tokenized(docs: DataFrame, stage: Stages, tokenizer_folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and report what the files hold: ``doc_id, start, n_tokens, ids_crc32, copy, shard``.

    ``start`` counts the ids of all documents before this one, over all shards.
    """
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    written = write_token_files(docs, definition, f"{stage.root}/tokens", stage)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shards = (written.groupBy("shard", "part").agg(F.sum("n_tokens").alias("n"))  # one row for each shard
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (read_token_files(written).join(shards, "shard")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "copy", "shard"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files and list where each one lies."""
    return tokenized(spark.read.parquet(table_path(folder, "documents")), Stages(spark, "tokens"))


def write_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs`` as token files; the last step of preparing a corpus."""
    return tokenized(docs, Stages(spark, "tokens"))
