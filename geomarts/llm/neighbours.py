"""Near-duplicate texts by min-max hashing of word shingles, confirmed on full sets.

A text's set holds its distinct runs of ``width`` words. One hash evaluation per permutation
gives two signature values, the smallest and the largest hash of the set; each agrees between
two sets with the probability of their Jaccard similarity. Bands take ``rows`` values, half
of the bands from the minima and half from the maxima. Texts that agree in a band are
compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.components import stars
from geomarts.llm.storage import stored
from geomarts.llm.texts import flat_bytes, mixed, slices, space_bytes, word_codes

BANDS = 32
ROWS = 5
_BLOCK = 4096


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle codes of each text; a text with fewer words is one shingle."""
    codes, words = word_codes(*flat_bytes(batch.column("text")), space_bytes())
    for start, end in zip(words[:-1], words[1:], strict=True):
        own = codes[start:end]
        n = max(len(own) - width + 1, min(len(own), 1))
        total = np.zeros(n, np.uint64)
        for k in range(min(width, len(own))):
            total = mixed(total + own[k : k + n])
        yield np.unique(total)


def band_keys(codes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band of the min-max signature of a set."""
    turns = mixed(np.arange(1, bands // 2 * rows + 1, dtype=np.uint64)) | np.uint64(1)
    low = np.full(len(turns), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(turns), np.uint64)
    for start in range(0, len(codes), _BLOCK):
        hashes = turns[:, None] * codes[None, start : start + _BLOCK]
        np.minimum(low, hashes.min(axis=1), out=low)
        np.maximum(high, hashes.max(axis=1), out=high)
    values = np.concatenate([low, high]).reshape(bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mixed(keys + values[:, k])
    return keys.view(np.int64)


def _sketches(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, prints, keys = [], [], []
                for codes in shingle_sets(part, width):
                    sizes.append(len(codes))
                    prints.append(hashlib.blake2b(codes.tobytes(), digest_size=16).digest())
                    keys.append(band_keys(codes, bands, rows) if len(codes) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "print", "keys"],
                )

    return run


def sketches(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """doc_id, set size, set fingerprint and band keys (null for an empty set) of every text."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _sketches(width, bands, rows), "doc_id long, n_shingles long, print binary, keys array<long>"
    )


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                held = pa.array([codes.view(np.int64) for codes in shingle_sets(part, width)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), held], ["doc_id", "codes"])

    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column("codes_a"), batch.column("codes_b"), strict=True)):
                left, right = a.values.to_numpy(), b.values.to_numpy()
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep[i] = 100 * shared >= percent * (len(left) + len(right) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``percent`` alike."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("codes").alias("codes_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("codes").alias("codes_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "codes_a", "codes_b").mapInArrow(
        _similar(percent), "a long, b long"
    )


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket members with their component so far, in the buckets that still hold several."""
    parts = links.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
    now = members.join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_keys = now.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return now.join(open_keys.select("key"), "key")


def _alike_sizes(percent: int):
    return 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")


def _hub_pairs(labelled: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each bucket's members beside one of them, chosen anew by bucket and turn."""
    mask = F.xxhash64("key", F.lit(turn)).bitwiseAND(F.lit((1 << 62) - 1))
    hubs = labelled.groupBy("key").agg(F.min(F.struct(F.col("doc_id").bitwiseXOR(mask), "doc_id", "component", "n")).alias("h"))
    hubs = hubs.select("key", F.col("h.doc_id").alias("other"), F.col("h.component").alias("other_component"), F.col("h.n").alias("other_n"))
    return labelled.join(hubs, "key").where((F.col("component") != F.col("other_component")) & _alike_sizes(percent))


def _rest_pairs(labelled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """What members outside their bucket's largest component may still be linked with.

    An exact prefix join of full sets: with shingles ordered from rare to common, two sets
    that are alike enough share one near the start of both. A text that differs from all
    others by its own shingles has none to share and makes no pairs, however large its bucket.
    """
    sizes = labelled.groupBy("key", "component").count()
    main = sizes.groupBy("key").agg(F.max(F.struct("count", "component")).alias("m")).select("key", F.col("m.component").alias("main"))
    outside = labelled.join(main, "key").where("component <> main").select("doc_id").distinct()
    texts = labelled.select("doc_id", "component", "n").distinct()

    codes = sets.join(texts, "doc_id").select("doc_id", "component", "n", F.explode("codes").alias("code"))
    ordered = (
        codes.join(codes.groupBy("code").agg(F.count("*").alias("held")), "code")
        .groupBy("doc_id", "component", "n")
        .agg(F.sort_array(F.collect_list(F.struct("held", "code"))).alias("codes"))
    )
    start = F.expr(f"slice(codes, 1, cast(n - ceil({percent} * n / 100) + 1 as int))")
    starts = stored(
        ordered.select("doc_id", "component", "n", F.posexplode(start).alias("at", "c"))
        .where("c.held > 1")
        .select("doc_id", "component", F.col("c.code").alias("code"), "n", (F.col("n") - F.col("at")).alias("left")),
        "set-starts",
    )
    others = starts.toDF("other", "other_component", "code", "other_n", "other_left")
    shared = F.least("left", "other_left") * (100 + percent) >= percent * (F.col("n") + F.col("other_n"))
    return (
        starts.join(outside, "doc_id", "left_semi")
        .join(others, "code")
        .where((F.col("component") != F.col("other_component")) & _alike_sizes(percent) & shared)
    )


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS, turns: int = 2
) -> DataFrame:
    """One row per text: doc_id, n_shingles, component_id and kept.

    Texts are linked when their shingle sets are at least ``percent`` alike, and
    ``component_id`` is the smallest doc_id that a text reaches over links. A pair at the
    threshold of 80 shares no band with a chance of 3 in a million.

    Equal sets are one set from the start, so copies cost nothing further. Members of a bucket
    are first compared with the bucket's smallest, then for ``turns`` rounds with another
    member, and those still apart by an exact prefix join. Pairs inside a component are never
    listed, so large groups of copies stay linear.

    Null and empty texts have no shingles and no links; they are all kept. Rows without a
    doc_id have a null component and are kept. Further columns of ``docs`` are not read.
    """
    sketch = stored(sketches(docs, width, bands, rows), "sketches")
    distinct = stored(
        sketch.where("n_shingles > 0 and doc_id is not null")
        .groupBy("print")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"), F.min_by("keys", "doc_id").alias("keys")),
        "distinct-sets",
    )
    keyed = distinct.select("doc_id", "n", F.explode("keys").alias("key"))
    crowded = keyed.groupBy("key").agg(F.min("doc_id").alias("least"), F.count("*").alias("m")).where("m > 1").drop("m")
    members = stored(keyed.join(crowded, "key"), "buckets")
    needed = members.select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stored(texts.join(needed, "doc_id", "left_semi").mapInArrow(_full_sets(width), "doc_id long, codes array<long>"), "sets")

    first = members.groupBy("doc_id").agg(F.min("least").alias("b")).where("b < doc_id").select(F.col("doc_id").alias("a"), "b")
    links = stars(_confirmed(first, sets, percent))
    members = members.select("doc_id", "n", "key")
    for turn in range(turns + 1):
        # Components only grow, so a bucket that holds a single one is done for good.
        labelled = stored(_labelled(members, links), "open-buckets")
        if labelled.isEmpty():
            break
        pairs = _hub_pairs(labelled, turn, percent) if turn < turns else _rest_pairs(labelled, sets, percent)
        pairs = pairs.select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()
        links = stars(links.unionByName(_confirmed(pairs, sets, percent)))
        members = labelled.drop("component")

    parts = links.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
    classes = distinct.join(parts, "doc_id", "left").select("print", F.coalesce("component", "doc_id").alias("component_id"))
    found = sketch.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("print")).alias("print"))
    return found.join(classes, "print", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
