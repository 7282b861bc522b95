"""How text filters overlap: what each removes, in every order in which they can be applied.

Documents arrive as a stream of files. A text's own filters are decided at once, but whether a
document repeats an earlier one (by doc_id) is not: a file that comes later can hold a smaller
id. So the smallest id of every text is kept as state. When a smaller one arrives, the failures
counted for the former holder are taken back and counted anew with the repetition.

The counts are kept per combination of failed filters. From these few rows follows the outcome
of every order.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.llm.storage import stored
from geomarts.sources.tables import batch_version_id, write_table
from geomarts.streaming.state import add_changes, read_changes, run_until_caught_up

#: Short, repetitive, shouting, with symbols, repeated.
FILTERS = "ABCDE"
REPEATED = "E"
SPACES = r"[\x20\x09-\x0D]+"
LAST_ID = 2**63 - 1

COUNTS = T.StructType().add("part", "string").add("fails", "string").add("good", "boolean").add("toxic", "boolean").add("n", "long")
#: For every text its smallest doc_id so far, and how many rows have it.
HOLDERS = T.StructType([T.StructField("key", T.BinaryType()), *COUNTS, T.StructField("first", T.LongType())])


def own_failures(text: Column) -> Column:
    """Letters of the filters that a text fails by itself, in order.

    A: under 100 words. B: fewer than four fifths of the words are different. C: more than a
    tenth of the characters are capitals A-Z. D: one of ``#$%&*|`` occurs.
    """
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": capitals * 100 > F.length(text) * 10,
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in fails.items()])


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Key of the text, part, own failures, labels and doc_id of every document; no text."""
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = docs.select(
        F.unhex(F.sha2(text, 256)).alias("key"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), own_failures(text).alias("fails"), F.col("doc_id").cast("long")
    )
    labelled = own.join(marks, F.col("doc_id") == F.col("labelled"), "left")
    return labelled.select("key", "part", "fails", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")], F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"))


def changes(judged: DataFrame, holders: DataFrame) -> DataFrame:
    """Signed counts that follow from newly arrived documents, in the columns of ``HOLDERS`` and ``holds``.

    Rows that hold their text's smallest id are the next ``holders``. Copies are summed up before
    they meet, so a text that many documents share makes few rows.
    """
    alike = [c for c in HOLDERS.names if c not in ("first", "n")]
    leader = F.min(F.struct("doc_id", "n"))
    arrived = judged.groupBy(*alike, "doc_id").agg(F.count("*").alias("n")).groupBy(*alike).agg(leader.alias("leader"), F.sum("n").alias("n"))
    rows = arrived.select(*alike, F.col("leader.doc_id").alias("first"), F.col("leader.n").alias("n_first"), "n", F.lit(False).alias("old")).unionByName(
        holders.select(*alike, "first", F.col("n").alias("n_first"), "n", F.lit(True).alias("old"))
    )
    text = Window.partitionBy("key")
    rows = rows.withColumn("former", F.min(F.when(F.col("old"), F.col("first"))).over(text)).withColumn("least", F.min("first").over(text))
    leading = F.when(F.col("first") == F.col("least"), F.col("n_first")).otherwise(0)

    def signed(n: Column, repeated: bool, holds: Column) -> Column:
        return F.struct(F.concat("fails", F.lit(REPEATED if repeated else "")).alias("fails"), n.alias("n"), holds.alias("holds"))

    none = F.lit(False)
    new = F.array(signed(leading, False, ~none), signed(F.col("n") - leading, True, none))
    taken_back = F.array(signed(-F.col("n"), False, none), signed(F.col("n"), True, none))
    # Former holders change nothing while no smaller id arrives, nor once they have been taken back.
    changed = rows.where(~F.col("old") | ((F.col("first") == F.col("former")) & (F.col("least") < F.col("former"))))
    each = changed.withColumn("change", F.explode(F.when(F.col("old"), taken_back).otherwise(new))).where("change.n <> 0")
    return each.select("key", "part", "good", "toxic", "first", "change.*")


def _smallest(holders: DataFrame) -> DataFrame:
    return holders.withColumn("least", F.min("first").over(Window.partitionBy("key"))).where("first = least")


def count_failures(docs: DataFrame, labels: DataFrame, folder: str) -> None:
    """Count the documents of the stream ``docs`` by the filters they fail, until it has caught up.

    ``folder`` keeps the progress, the state and the counts, so a later call goes on with the
    files that have arrived since, and a call that stopped partway is resumed. Null texts and
    languages count as empty; a document without doc_id comes after all others. ``labels`` has
    doc_id, quality and toxic; repeated labels of a document count as one, 1 before 0. Further
    columns are not read.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        holders = read_changes(batch.sparkSession, f"{folder}/holders", HOLDERS, batch_id)
        found = stored(changes(_judged(batch, labels), holders), "audit-changes")
        add_changes(found.where("holds"), f"{folder}/holders", HOLDERS, batch_id, _smallest)
        write_table(found.groupBy(*COUNTS.names[:-1]).agg(F.sum("n").alias("n")), f"{folder}/counts", version=batch_version_id(batch_id))

    run_until_caught_up(docs, count, f"{folder}/progress")


def failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """part, fails, good, toxic and n over everything that :func:`count_failures` has counted in ``folder``."""
    return read_changes(spark, f"{folder}/counts", COUNTS).groupBy(*COUNTS.names[:-1]).agg(F.sum("n").alias("n")).where("n <> 0")


def outcomes(counts: DataFrame) -> DataFrame:
    """What each filter does in each order of all: one row per part, filter_order and step.

    kept: documents left after this step. removed: those that this step takes out. redundant:
    those that fail its filter but are gone already. unique_fails: those that fail no other
    filter. good_lost and toxic_lost: those removed here that are labelled so. shapley: what
    the filter removes at any step, summed over all orders.
    """
    orders = ["".join(order) for order in itertools.permutations(FILTERS)]
    each = counts.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
    fails, order = F.split("fails", ""), F.split("filter_order", "")
    failed = F.array_contains(fails, order[F.col("step") - 1])
    gone = F.arrays_overlap(fails, F.slice(order, F.lit(1), F.col("step") - 1))
    share = (F.lit(len(orders)) / F.length("fails")).cast("long")

    def total(which: Column, n: Column = F.col("n")) -> Column:
        return F.coalesce(F.sum(F.when(which, n)), F.lit(0)).cast("long")

    return each.groupBy("part", "filter_order", "step").agg(
        total(~failed & ~gone).alias("kept"),
        total(failed & ~gone).alias("removed"),
        total(failed & gone).alias("redundant"),
        total(failed & (F.length("fails") == 1)).alias("unique_fails"),
        total(failed & ~gone & F.col("good")).alias("good_lost"),
        total(failed & ~gone & F.col("toxic")).alias("toxic_lost"),
        total(failed, F.col("n") * share).alias("shapley"),
    )
