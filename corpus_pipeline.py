"""From raw documents to encoded training texts.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written before
the next stage reads it. All but the last return documents with their columns unchanged:
toxic texts go, of equal texts and of near duplicates one stays, and the rest is repeated where
its domain has too few tokens. The last stage encodes what is left.

Documents are told apart by doc_id: rows that repeat one stand or fall together. Null texts are
empty texts, of which one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.copies import exact_copies
from geomarts.llm.jobs import TOXIC_FROM, held_out, quality_domains, tokenizer_file
from geomarts.llm.mixture import mixed_documents
from geomarts.llm.neighbours import near_duplicates
from geomarts.llm.pieces import encode_texts
from geomarts.llm.storage import stored, table
from geomarts.llm.toxicity import toxicity_scores

#: Wanted shares of tokens. Every document stays, so the total grows until both are met.
SHARES = {"good": 0.85, "poor": 0.15}


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``dropped``; rows without a doc_id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return _without(docs, toxicity_scores(docs, labels).where(F.col("score") >= TOXIC_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    found = stored(exact_copies(docs), "copies")
    return _without(docs, found.where("not kept").join(found.where("kept").select("doc_id"), "doc_id", "left_anti"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that share four fifths of their five-word shingles."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def mix_to_shares(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated until good and poor texts have their shares of tokens; none is lost."""
    return mixed_documents(docs, quality_domains(table(spark, tables_dir, "labels")), SHARES, keep_all=True)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of every text."""
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_to_shares),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
