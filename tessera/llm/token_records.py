"""Token ids in length-delimited record files with an offset index.

A data file is a row of framed records, one for each document:

====================  =====================================================
8 bytes               length of the payload, little-endian
4 bytes               masked CRC-32C of those 8 bytes
length                payload: token ids, little-endian, 2 or 4 bytes each
4 bytes               masked CRC-32C of the payload
====================  =====================================================

This is the framing that common training frameworks read record by record.  The
index is a Parquet table with the place of every record, so that a loader can read
records in any order.

Files are in ascending doc_id order.  A task writes a file under a name of its own
and reports its records; only what a successful task reported is in the index, so a
repeated task leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tables import stored, whole_text
from tessera.llm.words import find_words, hash_spans, pieces
from tessera.session import FileSystem, read_table, scratch_path

#: Bytes of a record besides its payload.
FRAME_BYTES = 16
#: Bytes of records that are read at a time; a longer record is read alone.
READ_BYTES = 8 << 20
#: Distinct words whose ids a task's process remembers.
REMEMBERED_WORDS = 2_000_000

INDEX_SCHEMA = "doc_id long, file string, position long, bytes long, n_tokens long, before long"


class WordEncoder:
    """Ids of texts for tokenizers that never join characters across white space.

    The texts' distinct words are encoded once and remembered, as sorted hashes with
    their ids in one array; all else is array look-up.  ``encode`` gives the ids of all
    texts in a row, each followed by ``end_id``, and how many each text has.
    """

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self._forget()
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != [
                i for word in "ab" for i in self.tokenizer.encode(word, add_special_tokens=False).ids]:
            raise ValueError(f"{path} doesn't encode words one by one")

    def _forget(self) -> None:
        # Entry 0 is the end of a text; no word's hash is looked up there.
        self.hashes = np.zeros(0, np.uint64)
        self.entries = np.zeros(0, np.int64)
        self.ids = [np.array([self.end_id], np.uint32)]
        self.counts = [np.array([1], np.int64)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(texts)
        hashes, first, which = np.unique(hash_spans(words.data, words.start, words.end), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new |= at == len(self.hashes)
        if new.any():
            data = words.data.tobytes()
            spelled = [data[a:b].decode() for a, b in zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)]
            known = sum(map(len, self.counts))
            self.counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            self.ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            self.entries = np.insert(self.entries, at[new], np.arange(known, known + len(found)))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.counts, self.ids = [np.concatenate(self.counts)], [np.concatenate(self.ids)]
        entries = self.entries[np.searchsorted(self.hashes, hashes)][which]
        entries = np.insert(entries, words.bounds[1:], 0)
        counts, ids = self.counts[0], self.ids[0]
        ends = np.cumsum(counts)
        lengths = counts[entries]
        done = np.cumsum(lengths)
        flat = ids[np.arange(int(done[-1]) if len(done) else 0) + np.repeat(ends[entries] - done, lengths)]
        return flat, np.diff(done[words.bounds[1:] + np.arange(len(texts))], prepend=0)


@cache
def _encoder(path: str, end_id: int) -> WordEncoder:
    return WordEncoder(path, end_id)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids below ``folder``.

    ``folder`` is a path or URI that all executors can write to; without a scheme it lies
    in the cluster's default file system, as for Spark.  ``tokenizer`` is the path of a
    tokenizer file on every executor.  The string of a special token in a text becomes
    that token, as the tokenizer has it.  Null and empty texts become records of the end id alone; rows with
    a null doc_id come first, and repeated rows are written as often as they come.

    Returns the index, one row for each record: ``doc_id``, ``file``, ``position`` and
    ``bytes`` of the record, ``n_tokens``, and ``start``, the ids of all records before.
    """
    largest = max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id)
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    folder = FileSystem(docs.sparkSession, folder).qualified(folder)
    system, path = _file_system(folder)
    system.create_dir(path)
    write = partial(_write_file, folder=folder, tokenizer=tokenizer, end_id=end_id, width="<u2" if largest < 1 << 16 else "<u4")
    index = stored(rows.mapInArrow(write, INDEX_SCHEMA), "record-index")
    # One row for each file: where its ids start among all ids.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"), F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"))
    earlier = W.orderBy("first", "file").rowsBetween(W.unboundedPreceding, -1)
    files = stored(files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset")), "record-files")
    return index.join(files, "file").select(
        "doc_id", "file", "position", "bytes", "n_tokens", (F.col("offset") + F.col("before")).alias("start"))


def _write_file(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, width: str) -> Iterator[pa.RecordBatch]:
    file = posixpath.join(folder, f"ids-{uuid.uuid4().hex}.records")
    system, path = _file_system(file)
    out, position, before = None, 0, 0
    for batch in batches:
        for first, last in pieces(batch["text"]):
            flat, tokens = _encoder(tokenizer, end_id).encode(batch["text"].slice(first, last - first))
            ids, ends = flat.astype(width).tobytes(), np.cumsum(tokens) * np.dtype(width).itemsize
            data, sizes = frame([ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())])
            out = out or system.open_output_stream(path)
            out.write(data)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(first, last - first), pa.array([file] * len(sizes), pa.string()),
                pa.array(position + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(tokens),
                pa.array(before + np.cumsum(tokens) - tokens)], ["doc_id", "file", "position", "bytes", "n_tokens", "before"])
            position, before = position + int(sizes.sum()), before + int(tokens.sum())
    if out:
        out.close()


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that the rows of ``index`` name, in whatever order they are.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.  A record that does not
    match its checksums or its index row is an error.
    """
    rows = index.select("doc_id", "start", "n_tokens", "file", "position", "bytes")
    return rows.mapInArrow(_read_batches, "doc_id long, start long, n_tokens long, ids array<int>")


def records_digest(index: DataFrame) -> DataFrame:
    """Like ``read_records``, with ``ids_crc32`` instead of the ids: the CRC-32 of the
    ids as little-endian unsigned 32-bit integers."""
    rows = index.select("doc_id", "start", "n_tokens", "file", "position", "bytes")
    return rows.mapInArrow(partial(_read_batches, digest=True), "doc_id long, start long, n_tokens long, ids_crc32 long")


def _read_batches(batches: Iterator[pa.RecordBatch], digest: bool = False) -> Iterator[pa.RecordBatch]:
    name, source = None, None
    for batch in batches:
        for part in _parts(batch):
            files, position, size = part["file"].to_pylist(), part["position"].to_numpy(), part["bytes"].to_numpy()
            # Records that follow one another in a file are read at once.
            follows = np.array([a == b for a, b in zip(files, files[1:])], bool) & (position[:-1] + size[:-1] == position[1:])
            cuts = [0, *(np.flatnonzero(~follows) + 1).tolist(), len(part)]
            records = []
            for a, b in zip(cuts, cuts[1:]):
                if files[a] != name:
                    system, path = _file_system(files[a])
                    name, source = files[a], system.open_input_file(path)
                data = source.read_at(int(size[a:b].sum()), int(position[a]))
                records += [data[i : i + n] for i, n in zip((position[a:b] - position[a]).tolist(), size[a:b].tolist())]
            ids = [np.frombuffer(data, _width(len(data), n)) for data, n in zip(unframe(records), part["n_tokens"].to_pylist())]
            if digest:
                last = pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())
            else:
                last = pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["start"], part["n_tokens"], last],
                                             ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"])


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose records have about ``READ_BYTES`` together."""
    ends = np.cumsum(batch["bytes"].to_numpy())
    first = 0
    while first < len(batch):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + READ_BYTES, side="right"))
        last = max(last, first + 1)
        yield batch.slice(first, last - first)
        first = last


def _width(size: int, tokens: int) -> str:
    if size not in (2 * tokens, 4 * tokens):
        raise ValueError(f"a record of {size} bytes can't hold {tokens} ids")
    return "<u2" if size == 2 * tokens else "<u4"


def frame(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Framed records one after the other, and the size of each."""
    lengths = [len(p).to_bytes(8, "little") for p in payloads]
    sums = masked_crc32c(lengths + payloads).astype("<u4").tobytes()
    n = 4 * len(payloads)
    parts = [x for i, (length, payload) in enumerate(zip(lengths, payloads))
             for x in (length, sums[4 * i : 4 * i + 4], payload, sums[n + 4 * i : n + 4 * i + 4])]
    return b"".join(parts), np.array([len(p) + FRAME_BYTES for p in payloads], np.int64)


def unframe(records: list[bytes]) -> list[bytes]:
    """Payloads of framed records, after checking lengths and checksums."""
    lengths, payloads = [r[:8] for r in records], [r[12:-4] for r in records]
    stated = np.frombuffer(b"".join([r[8:12] for r in records] + [r[-4:] for r in records]), "<u4")
    if any(int.from_bytes(n, "little") != len(p) for n, p in zip(lengths, payloads)) or (stated != masked_crc32c(lengths + payloads)).any():
        raise ValueError("a record doesn't match its length or its checksum")
    return payloads


# CRC-32C is linear: the checksum of joined data is the first part's, carried over as
# many zero bytes as the second part has, combined with the second part's.  So all
# checksums of a batch are computed together, halving the number of parts each time.

def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1).astype(np.uint32)
    return table


@cache
def _carry_tables(level: int) -> np.ndarray:
    """What each byte of a checksum becomes over ``2 ** level`` zero bytes."""
    if level == 0:
        byte = np.arange(256, dtype=np.uint32)
        shifted = [byte << np.uint32(8 * i) for i in range(4)]
        return np.stack([(x >> np.uint32(8)) ^ _byte_table()[x & np.uint32(255)] for x in shifted])
    half = _carry_tables(level - 1)
    return np.stack([_carry(x, half) for x in half])


def _carry(sums: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return (tables[0][sums & np.uint32(255)] ^ tables[1][(sums >> np.uint32(8)) & np.uint32(255)]
            ^ tables[2][(sums >> np.uint32(16)) & np.uint32(255)] ^ tables[3][sums >> np.uint32(24)])


def masked_crc32c(parts: list[bytes]) -> np.ndarray:
    """The CRC-32C of every part, rotated and shifted so that it can be stored with the data."""
    sums = np.zeros(len(parts), np.uint32)
    sizes = np.array([len(p) for p in parts], np.int64)
    # Parts of similar size share an array whose rows are filled up with leading zeros, which change nothing.
    levels = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
    for level in np.unique(levels):
        members = np.flatnonzero(levels == level)
        width = 1 << level
        rows = np.frombuffer(b"".join([parts[i].rjust(width, b"\0") for i in members]), np.uint8).reshape(len(members), width)
        values = _byte_table()[rows]
        for step in range(level):
            values = _carry(values[:, ::2], _carry_tables(step)) ^ values[:, 1::2]
        sums[members] = values[:, 0] if width else 0
    # The start value 0xFFFFFFFF, carried over each part's length.
    start = np.full(len(parts), 0xFFFFFFFF, np.uint32)
    for level in range(int(sizes.max(initial=0)).bit_length()):
        odd = (sizes >> level) & 1 == 1
        start[odd] = _carry(start[odd], _carry_tables(level))
    sums ^= start ^ np.uint32(0xFFFFFFFF)
    return ((sums >> np.uint32(15)) | (sums << np.uint32(17))) + np.uint32(0xA282EAD8)


def encode_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the ids of all documents to new record files in the shared scratch space and
    return what the files hold: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``tokenizer_folder`` holds ``word_bpe_49k.json``; by default it is ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return records_digest(write_records(docs, scratch_path(docs.sparkSession, "token-records"), tokenizer, end_id=2))


def token_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token records of every document, as read back from their files."""
    return encode_documents(read_table(spark, folder, "documents"))
