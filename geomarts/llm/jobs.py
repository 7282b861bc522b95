"""The text operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The folder holds
``documents``, ``labels``, ``pages`` and ``embeddings``, each as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.audit import count_failures, failure_counts, outcomes
from geomarts.llm.copies import exact_copies
from geomarts.llm.graphs import nearest_vectors
from geomarts.llm.idfiles import read_id_files, write_id_files
from geomarts.llm.licenses import license_notices
from geomarts.llm.mixture import fit_mixture
from geomarts.llm.neighbours import near_duplicates
from geomarts.llm.pages import main_texts
from geomarts.llm.pieces import encode_texts
from geomarts.llm.secrets import KINDS, secret_spans
from geomarts.llm.storage import arriving, table
from geomarts.llm.tokens import commit_all, token_counts
from geomarts.llm.toxicity import toxicity_scores
from geomarts.llm.whitening import whitened_components
from geomarts.session import work_dir

#: Score from which a text counts as toxic.
TOXIC_FROM = 0.7
#: Wanted shares of tokens in texts of good and of poor quality.
SHARES = {"good": 0.9, "poor": 0.1}
#: Byte-level vocabularies whose tokens are counted.
VOCABULARIES = ("byte_bpe_50k", "byte_bpe_multi_50k")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document, with the places of the phrases."""
    found = license_notices(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.col("phrase_labels").alias("base_labels"),
        "labels",
        "score",
    )


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its equal texts stays."""
    return exact_copies(table(spark, tables_dir, "documents"))


def quality_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of the documents whose quality is labelled."""
    return labels.where("quality is not null").select("doc_id", F.when(F.col("quality") == 1, "good").otherwise("poor").alias("domain"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take every document so that good and poor texts meet their shares of tokens."""
    docs = table(spark, tables_dir, "documents")
    mixture, traits = fit_mixture(docs, quality_domains(table(spark, tables_dir, "labels")), SHARES)
    return mixture.applied(traits).select("doc_id", "n_tokens", F.col("likelihoods")[0].alias("p_good"), "rate", "copies")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return main_texts(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = VOCABULARIES, folder: str | None = None) -> DataFrame:
    """The number of tokens of every document under each vocabulary."""
    docs = table(spark, tables_dir, "documents")
    counts = [token_counts(docs, tokenizer_file(f"{name}.tiktoken", folder), name) for name in names]
    return reduce(DataFrame.unionByName, counts)


def count_tokens(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = VOCABULARIES, folder: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a new rollup of all documents."""
    return commit_all(spark, work_dir(spark, "llm", "token-rollup"), [("documents", None, document_tokens(spark, tables_dir, names, folder))])


def encode_pieces(spark: SparkSession, tables_dir: str, name: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """The two best segmentations of every document, with their scores."""
    return encode_texts(table(spark, tables_dir, "documents"), tokenizer_file(name, folder))


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = toxicity_scores(table(spark, tables_dir, "documents"), labels)
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of texts that share four fifths of their word pairs."""
    return near_duplicates(table(spark, tables_dir, "documents"), width=2)


def _listed(spans: Column) -> Column:
    written = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(written, ",")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, and all spans as ``kind:start:end``."""
    found = secret_spans(table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def write_token_ids(spark: SparkSession, tables_dir: str, name: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, as read from the files written here."""
    files = work_dir(spark, "llm", "id-files")
    write_id_files(table(spark, tables_dir, "documents"), tokenizer_file(name, folder), files)
    return read_id_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the 16 leading principal components, scaled to unit variance."""
    return whitened_components(table(spark, tables_dir, "embeddings"))


def audit_filters(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """What five text filters remove per language, in each order in which they can be applied.

    A batch takes as many files as the cluster has cores, unless ``files_per_batch`` is given.
    """
    folder = work_dir(spark, "llm", "filter-audit")
    docs = arriving(spark, tables_dir, "documents", files_per_batch or spark.sparkContext.defaultParallelism)
    count_failures(docs, table(spark, tables_dir, "labels"), folder)
    return outcomes(failure_counts(spark, folder))
