"""Token ids of a whole corpus in compact binary files.

Ids are numbered anew by how often they occur, so most of them fit one byte. A number is
written in as few whole bytes as it needs, 1 to 4. These lengths stand apart from the numbers,
four to a control byte, so a reader looks them up in a table and takes all numbers of a file
with a few array operations.

A folder of such files holds three tables. ``documents`` has a row per document, in ascending
order of doc_id over all files: ``doc_id``, ``n_tokens``, ``control``, ``data``, the number of
its ``file`` and the ids ``before`` it there. ``files`` says at which id of the corpus each
file starts, and ``ranks`` lists the ids by number.
"""

from __future__ import annotations

import array
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.llm.storage import stored
from geomarts.llm.texts import flat_bytes, slices

#: Lengths of the four numbers of each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: Bits that count of the four bytes from a number's start on, by its length.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
#: Words whose ids a worker remembers.
HELD_WORDS = 1 << 20
#: Bytes of text encoded at once. The more, the fewer words are looked up again.
ENCODED_BYTES = 4 << 20


def _starts(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they follow one another, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def pack(numbers: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of each run of ``numbers``; ``starts`` has their bounds."""
    counts = np.diff(starts)
    longer = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    groups = _starts(-(-counts // 4))
    slots = np.zeros(4 * groups[-1], np.uint8)
    slots[np.arange(len(numbers)) + np.repeat(4 * groups[:-1] - starts[:-1], counts)] = longer
    control = slots.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= longer[:, None]]
    return _binary(control, groups), _binary(data, _starts(longer + np.int64(1))[starts])


def unpack(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """All numbers of the runs that :func:`pack` wrote, one run after another."""
    slots = 4 * -(-counts // 4)
    place = np.arange(slots.sum()) - np.repeat(_starts(slots)[:-1], slots)
    lengths = LENGTHS[flat_bytes(control)[0]].ravel()[place < np.repeat(counts, slots)]
    held = np.append(flat_bytes(data)[0], np.zeros(3, np.uint8)).astype(np.uint32)
    at = _starts(lengths)[:-1]
    return (held[at] | held[at + 1] << 8 | held[at + 2] << 16 | held[at + 3] << 24) & MASKS[lengths]


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


class Encoder:
    """Ids of many texts at once, each different word encoded once."""

    def __init__(self, vocabulary: bytes, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.by_word = by_word
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end_id`` after each, and where each text starts."""
        texts = pc.fill_null(texts, "")
        parts = pc.ascii_split_whitespace(texts) if self.by_word else pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
        words = parts.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, different))
        new = [at for at, own in enumerate(ids) if own is None]
        for at, found in zip(new, self.tokenizer.encode_batch_fast([different[at] for at in new], add_special_tokens=False), strict=True):
            ids[at] = self.known[different[at]] = array.array("I", found.ids).tobytes()
        if len(self.known) > HELD_WORDS:
            self.known = dict(zip(different, ids, strict=True))
        return self._joined(ids, words.indices.to_numpy(), np.diff(parts.offsets.to_numpy()), end_id)

    @staticmethod
    def _joined(ids: list[bytes], words: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        # The end of a text is one more word.
        flat = np.append(np.frombuffer(b"".join(ids), np.uint32), np.uint32(end_id))
        lengths = np.append(np.fromiter(map(len, ids), np.int64, len(ids)) // 4, 1)
        ends = np.cumsum(counts)
        words = np.insert(words.astype(np.int64), ends, len(ids))
        own = lengths[words]
        out = _starts(own)
        places = np.arange(out[-1]) + np.repeat(_starts(lengths)[words] - out[:-1], own)
        return flat[places], out[_starts(counts + 1)]


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: bytes, by_word: bool) -> Encoder:
    """One for all tasks that a worker runs, with the words that it has met."""
    return Encoder(vocabulary, by_word)


_ENCODED = "doc_id long, n_tokens long, control binary, data binary"


def _encoded(vocabulary: bytes, by_word: bool, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, by_word)
        for batch in batches:
            for part in slices(batch, size=ENCODED_BYTES):
                ids, starts = encoder.encode(part.column("text"), end_id)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(starts)), *pack(ids, starts)], ["doc_id", "n_tokens", "control", "data"])

    return run


def _numbers(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    counts = part.column("n_tokens").to_numpy()
    return unpack(part.column("control"), part.column("data"), counts), counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a task's texts."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for part in slices(batch, "data"):
            own = np.bincount(_numbers(part)[0], minlength=len(total))
            own[: len(total)] += total
            total = own
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


def _renumbered(ranks: np.ndarray):
    """The same texts with every id replaced by its rank, counted on within the task's file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "data"):
                ids, counts = _numbers(part)
                starts = _starts(counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_tokens"), *pack(ranks[ids], starts), pa.array([file] * len(counts), pa.int32()), pa.array(before + starts[:-1])],
                    ["doc_id", "n_tokens", "control", "data", "file", "before"],
                )
                before += int(starts[-1])

    return run


def write_id_files(docs: DataFrame, vocabulary: bytes, path: str, end_id: int = 1, by_word: bool = True) -> None:
    """Encode the whole ``text`` of every document and write the ids to the new folder ``path``.

    ``vocabulary`` holds the bytes of a tokenizers file. No special tokens are added, and their
    names in a text are ordinary text. ``end_id`` follows each document's ids. With ``by_word``
    each different word is encoded once, which is right for vocabularies that drop white space;
    without it texts are encoded whole.

    Null texts count as empty and hold ``end_id`` alone. Documents stand in ascending order of
    doc_id, those without one first; rows that repeat a doc_id are all kept, in an order that
    depends on their texts alone. An empty table gives files without documents. Further
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = stored(texts.mapInArrow(_encoded(vocabulary, by_word, end_id), _ENCODED), "token-ids", "zstd")
    counts = encoded.select("n_tokens", "control", "data").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # As many rows as the vocabulary has entries, at most.
    ids = [row["id"] for row in counts.orderBy(F.desc("n"), "id").collect()]
    ranks = np.zeros(max(ids, default=0) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))
    in_order = encoded.withColumn("tie", F.xxhash64("control", "data")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    in_order.mapInArrow(_renumbered(ranks), f"{_ENCODED}, file int, before long").write.parquet(f"{path}/documents", compression="zstd")
    spark.createDataFrame(list(enumerate(ids)), "number int, id long").coalesce(1).write.parquet(f"{path}/ranks")
    sizes = spark.read.parquet(f"{path}/documents").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")).write.parquet(f"{path}/files")


def _decoded(ids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "data"):
                numbers, counts = _numbers(part)
                tokens = _binary(ids[numbers].view(np.uint8), 4 * _starts(counts))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("start"), part.column("n_tokens"), tokens], ["doc_id", "start", "n_tokens", "ids"])

    return run


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it. ``ids`` holds little-endian 32-bit
    numbers, as ``numpy.frombuffer(ids, "<u4")`` reads them.
    """
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("number").collect()
    files = spark.read.parquet(f"{path}/files")
    rows = spark.read.parquet(f"{path}/documents").join(files, "file").withColumn("start", F.col("first") + F.col("before"))
    ids = np.array([row["id"] for row in ranks], "<u4")
    return rows.select("doc_id", "start", "n_tokens", "control", "data").mapInArrow(_decoded(ids), "doc_id long, start long, n_tokens long, ids binary")
