"""Token counts by source, language and tokenizer version, kept up to date by signed changes.

Every batch of changes is committed once, under its own name, as a small table of differences:
what documents count now less what they counted before. Inserts, deletes and revised texts are
all such differences, and the totals are their sum.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.texts import slices
from geomarts.sources.tables import latest_version, ledger_entries, read_table, write_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that are too long for the pattern; the last character may belong to the next word.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
KEYS = ("source", "lang", "tokenizer")
_TOTALS = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


class Counter:
    """Counts the tokens of whole texts with the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: bytes, tokenizer: str):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.words = tiktoken.Encoding(tokenizer, pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.piece = tiktoken.Encoding(f"{tokenizer} piece", pat_str=r"[\s\S]+", mergeable_ranks=table, special_tokens={})

    def count(self, text: str | None) -> int:
        """The number of tokens; a long run of white space is encoded as the one piece that it is."""
        if not text:
            return 0
        total = start = 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            total += len(self.words.encode_ordinary(text[start : run.start()])) + len(self.piece.encode_ordinary(text[run.start() : end]))
            start = end
        return total + len(self.words.encode_ordinary(text[start:] if start else text))


def _counted(ranks: bytes, tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks, tokenizer)
        for batch in batches:
            for part in slices(batch):
                n = [counter.count(text) for text in part.column("text").to_pylist()]
                columns = [part.column(c) for c in ("doc_id", "source", "lang")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([tokenizer] * len(n), pa.string()), pa.array(n, pa.int64())],
                    ["doc_id", "source", "lang", "tokenizer", "n_tokens"],
                )

    return run


def token_counts(docs: DataFrame, ranks: bytes, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and n_tokens of every text.

    ``ranks`` holds the lines of a byte-level vocabulary (token in base 64, rank) and
    ``tokenizer`` its version's name. Null and empty texts have 0 tokens.
    """
    kept = docs.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("source", "lang", "text")])
    return kept.mapInArrow(_counted(ranks, tokenizer), "doc_id long, source string, lang string, tokenizer string, n_tokens long")


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """What the totals change by when the counts ``before`` are replaced by those ``after``.

    Without ``before`` the documents are new, without ``after`` they are deleted. A document
    whose text, source, language or tokenizer changed is in both.
    """
    signed = [
        counts.select(*KEYS, F.lit(sign).cast("long").alias("n_documents"), (F.col("n_tokens") * sign).alias("n_tokens"))
        for counts, sign in ((before, -1), (after, 1))
        if counts is not None
    ]
    return _summed(signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1]))


def commit_changes(changes: DataFrame, path: str, batch: str) -> bool:
    """Add a batch of signed changes to the rollup at ``path``; False if it is there already.

    A batch that stopped partway has no complete table and is written anew. If two runs commit
    the same batch at once, only the later table counts.
    """
    place = f"{path.rstrip('/')}/batch={batch}"
    if latest_version(changes.sparkSession, place):
        return False
    write_table(changes.coalesce(1), place)
    return True


def commit_all(spark: SparkSession, path: str, batches: Iterable[tuple[str, DataFrame | None, DataFrame | None]]) -> DataFrame:
    """Commit batches of (name, counts before, counts after) in order, each once, and return the totals."""
    for name, before, after in batches:
        commit_changes(signed_changes(before, after), path, name)
    return token_totals(spark, path)


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """source, lang, tokenizer, n_documents and n_tokens over all committed batches.

    Null sources and languages form groups of their own. Groups whose documents are all
    deleted are left out. A rollup without batches has no rows.
    """
    total = spark.createDataFrame([], _TOTALS)
    for name in sorted(ledger_entries(spark, path)):
        place = f"{path.rstrip('/')}/{name}"
        if latest_version(spark, place):
            total = total.unionByName(read_table(spark, place))
    return _summed(total).where("n_documents <> 0 or n_tokens <> 0")
