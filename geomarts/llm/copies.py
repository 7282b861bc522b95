"""Exact copies of texts, found through an extendible-hash index on shared files.

Every task compares the copies among its own rows at once and writes one page per distinct
text to the shared folder, holding the packed text and the best of its rows. The directory of
the index doubles until no bucket is overfull, at most to ``DEPTH`` bits. Owner tasks then
read their buckets in key order and chain the pages of a key, comparing the texts' bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.storage import stored
from geomarts.llm.texts import slices

#: Pages that a bucket holds before it splits, and the most bits that tell buckets apart.
CAPACITY = 5_000
DEPTH = 16
#: Bytes of packed texts that a task remembers before it writes its pages.
HELD_BYTES = 32 << 20

_SPACES = b" \t\n\x0b\x0c\r"
_ROWS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("row", pa.int64()),
        ("page", pa.int64()),
        ("text_sha256", pa.string()),
        ("packed", pa.binary()),
        ("key", pa.int64()),
        ("n_chars", pa.int64()),
        ("copies", pa.int64()),
    ]
)
_ROWS_SQL = "doc_id long, row long, page long, text_sha256 string, packed binary, key long, n_chars long, copies long"


def _rank(n_chars: int, doc_id: int | None) -> tuple:
    """Sorts the row that stays first: most characters, then smallest doc_id, nulls last."""
    return (-n_chars, doc_id is None, doc_id or 0)


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every document, and one with the packed text for each distinct text held."""
    pack = zstandard.ZstdCompressor(level=1).compress
    row = TaskContext.get().partitionId() << 36
    pages: dict[bytes, list] = {}
    held = 0

    def written() -> pa.RecordBatch:
        made = [
            {"doc_id": doc_id, "row": best, "page": page, "packed": packed, "key": key, "n_chars": n, "copies": copies}
            for packed, (page, key, n, doc_id, best, copies) in pages.items()
        ]
        return pa.RecordBatch.from_pylist(made, _ROWS)

    for batch in batches:
        for part in slices(batch):
            ids = part.column("doc_id").to_pylist()
            chars = pc.fill_null(pc.utf8_length(part.column("text")), 0).to_pylist()
            texts = pc.fill_null(part.column("text").cast(pa.large_binary()), b"")
            rows, where, prints = [], [], []
            for doc_id, n, text in zip(ids, chars, texts, strict=True):
                bare = text.as_py().translate(None, _SPACES)
                digest = hashlib.sha256(bare)
                packed = pack(bare)
                page = pages.get(packed)
                if page is None:
                    key = int.from_bytes(digest.digest()[:8], "big", signed=True)
                    pages[packed] = page = [row, key, n, doc_id, row, 0]
                    held += len(packed) + 300
                elif _rank(n, doc_id) < _rank(page[2], page[3]):
                    page[2:5] = n, doc_id, row
                page[5] += 1
                rows.append(row)
                where.append(page[0])
                prints.append(digest.hexdigest())
                row += 1
            none = [None] * len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip([ids, rows, where, prints, none, none, none, none], _ROWS.types, strict=True)], schema=_ROWS
            )
            if held > HELD_BYTES:
                yield written()
                pages, held = {}, 0
    if pages:
        yield written()


def directory(loads: dict[int, int], capacity: int, depth: int) -> list[tuple[int, int]]:
    """(first slot, last slot) of each bucket, over 2**depth slots of the key range.

    Starts with one bucket and halves overfull ones, which doubles the directory whenever a
    bucket already uses all its bits. A bucket of one slot keeps any number of pages.
    """
    total = [0] * (2**depth + 1)
    for slot in range(2**depth):
        total[slot + 1] = total[slot] + loads.get(slot, 0)
    done, waiting = [], [(0, 2**depth)]
    while waiting:
        start, end = waiting.pop()
        if end - start > 1 and total[end] - total[start] > capacity:
            middle = (start + end) // 2
            waiting += [(middle, end), (start, middle)]
        else:
            done.append((start, end - 1))
    return done


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pages in key order, the best first: the row that stays for each page's text."""
    current, chain = None, {}
    for batch in batches:
        keeps = []
        for key, packed, doc_id, row in zip(*(batch.column(c).to_pylist() for c in ("key", "packed", "doc_id", "row")), strict=True):
            if key != current:
                current, chain = key, {}
            keeps.append(chain.setdefault(packed, (doc_id, row)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page"), pa.array([k[0] for k in keeps], pa.int64()), pa.array([k[1] for k in keeps], pa.int64()), batch.column("copies")],
            ["page", "keep_id", "keep_row", "copies"],
        )


def exact_copies(docs: DataFrame, capacity: int = CAPACITY, depth: int = DEPTH) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical without white space (space, tab, line feed,
    vertical tab, form feed, return). Of equal texts the one with the most characters stays,
    then the smallest doc_id; a null doc_id comes last. Exactly one row of a group is kept,
    also when whole rows repeat. Null texts count as empty, and all empty texts are equal.
    An empty table gives an empty result. Further columns of ``docs`` are not read.

    ``text_sha256`` is the hash of the text without white space in UTF-8. ``capacity`` is the
    number of pages at which a bucket splits and ``depth`` the most bits of the directory,
    whose size this bounds at 2**depth entries. A text that a third of all documents share
    makes one page per task, not one per document.
    """
    index = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pages, _ROWS_SQL), "copy-index"
    )
    slot = F.shiftright("key", 64 - depth) + (1 << (depth - 1))
    pages = index.where("packed is not null").withColumn("slot", slot.cast("int"))
    loads = {r["slot"]: r["count"] for r in pages.groupBy("slot").count().collect()}
    buckets = directory(loads, capacity, depth)
    slots = docs.sparkSession.createDataFrame(buckets, "first int, last int").select(
        F.explode(F.sequence("first", "last")).alias("slot"), F.col("first").alias("bucket")
    )
    owned = (
        pages.join(F.broadcast(slots), "slot")
        .repartition(max(len(buckets), 2), "bucket")
        .sortWithinPartitions("bucket", "key", F.desc("n_chars"), F.asc_nulls_last("doc_id"))
        .select("key", "packed", "doc_id", "row", "page", "copies")
        .mapInArrow(_chains, "page long, keep_id long, keep_row long, copies long")
    )
    owned = stored(owned, "copy-owners")
    sizes = owned.groupBy("keep_row").agg(F.sum("copies").alias("group_size"))
    found = owned.drop("copies").join(sizes, "keep_row")
    return (
        index.where("packed is null")
        .select("doc_id", "row", "page", "text_sha256")
        .join(found, "page")
        .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
    )
