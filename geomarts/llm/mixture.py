"""Mixing documents to target shares of domains that are known for some of them only.

A classifier learns from labelled documents how likely each domain is for a text, from traits
of the whole text. Rates say how often each document is taken. They are the nonnegative rates,
nearest to one, whose expected tokens by domain match the targets; a projected gradient finds
them. Documents with equal traits have equal rates, so its steps run on a table of traits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.storage import stored

#: Traits of a text and the bounds between their steps; shares are of its characters.
TRAITS = {
    "signs": (0.001, 0.01, 0.03, 0.08),
    "capitals": (0.02, 0.05, 0.15, 0.4),
    "digits": (0.001, 0.01, 0.05),
    "word_length": (3.0, 5.0, 7.0, 10.0),
    "distinct_words": (0.1, 0.3, 0.5, 0.8),
    "words": (10.0, 50.0, 200.0, 1000.0),
}
#: Steps of the gradient at most, and the miss (as a share of all tokens) at which it ends.
STEPS = 60
MISS = 1e-4


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with further columns that are computed once, however often later ones use them.

    The optimizer copies a column's expression into every use of it, but not past ``inline``.
    """
    return df.select("*", F.struct(*columns).alias("_once")).select(*df.columns, F.inline(F.array("_once")))


def with_traits(df: DataFrame) -> DataFrame:
    """``df`` (with text) and ``n_tokens``, its words between white space, and ``traits``, the step of each."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"\s+"), "")
    size = F.greatest(F.length(text), F.lit(1))
    n = F.greatest(F.size(words), F.lit(1))
    values = {
        "signs": F.regexp_count(text, F.lit(r"[!-+/:-@\[-`{-~]")) / size,
        "capitals": F.regexp_count(text, F.lit("[A-Z]")) / size,
        "digits": F.regexp_count(text, F.lit("[0-9]")) / size,
        "word_length": size / n,
        "distinct_words": F.size(F.array_distinct(words)) / n,
        "words": n.cast("double"),
    }
    measured = _once(df, F.size(words).cast("long").alias("n_tokens"), F.struct(*[v.alias(k) for k, v in values.items()]).alias("measured"))
    steps = [sum(((F.col("measured")[name] >= bound).cast("int") for bound in bounds), F.lit(0)) for name, bounds in TRAITS.items()]
    return _once(measured, F.array(*steps).alias("traits")).drop("measured")


class Mixture:
    """Domain likelihoods and rates, as expressions over ``traits``."""

    def __init__(self, domains: list[str], posteriors: list[Column]):
        self.domains, self.posteriors = domains, posteriors
        self.steps: list[list[float]] = []
        self.least = 0.0

    def rates(self, likelihoods: str) -> Column:
        """The rate after all steps so far, from the column ``likelihoods``."""
        if not self.steps:
            return F.lit(1.0)
        steps = ", ".join(f"array({', '.join(f'{g!r}D' for g in slope)})" for slope in self.steps)
        slope = " + ".join(f"step[{k}] * {likelihoods}[{k}]" for k in range(len(self.domains)))
        return F.expr(f"aggregate(array({steps}), 1D, (rate, step) -> greatest({self.least}D, rate - ({slope})))")

    def applied(self, df: DataFrame) -> DataFrame:
        """``df`` with likelihoods, rate and copies; it has doc_id, n_tokens and traits.

        The part of a rate beyond whole copies becomes one more copy for that share of the
        documents, chosen by a hash of doc_id.
        """
        chance = F.pmod(F.xxhash64("doc_id", F.lit("mixture")), F.lit(1 << 30)) / float(1 << 30)
        likely = _once(df, F.array(*self.posteriors).alias("likelihoods"))
        return (
            _once(likely, self.rates("likelihoods").alias("rate"))
            .withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
        )


def _classifier(known: DataFrame, domains: list[str]) -> list[Column]:
    """Likelihood of each domain given the traits: naive Bayes with one added to every count."""
    counted = known.select("domain", F.posexplode("traits").alias("trait", "step")).groupBy("domain", "trait", "step").count()
    counts = {(r["domain"], r["trait"], r["step"]): r["count"] for r in counted.collect()}
    sizes = {d: sum(n for (domain, trait, _), n in counts.items() if domain == d and trait == 0) for d in domains}
    logs = []
    for d in domains:
        score = F.lit(math.log((sizes[d] + 1) / (sum(sizes.values()) + len(domains))))
        for trait, bounds in enumerate(TRAITS.values()):
            own = [math.log((counts.get((d, trait, step), 0) + 1) / (sizes[d] + len(bounds) + 1)) for step in range(len(bounds) + 1)]
            score = score + F.array(*[F.lit(v) for v in own])[F.col("traits")[trait]]
        logs.append(score)
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    total = sum((F.exp(score - top) for score in logs), F.lit(0.0))
    return [F.exp(score - top) / total for score in logs]


def fit_mixture(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], keep_all: bool = False) -> tuple[Mixture, DataFrame]:
    """The mixture, and the table of doc_id, n_tokens and traits that it was fitted on.

    ``labelled`` has doc_id and domain, ``targets`` the wanted share of tokens by domain. The
    wanted total is that of ``docs``. With ``keep_all`` every document is taken at least once,
    and the total grows until no domain has to shrink.

    Null and empty texts have no tokens and count with their likelihoods like all others. Rows
    of ``labelled`` with a null or a domain without target are not used. Without labels all
    domains are equally likely. Further columns are not read.
    """
    domains = sorted(targets)
    weights = [targets[d] / sum(targets.values()) for d in domains]
    table = stored(with_traits(docs.select(F.col("doc_id").cast("long"), "text")).drop("text"), "traits")
    labelled = labelled.where(F.col("domain").isin(domains)).groupBy(F.col("doc_id").cast("long")).agg(F.min("domain").alias("domain"))
    mixture = Mixture(domains, _classifier(table.join(labelled, "doc_id"), domains))
    groups = table.groupBy("traits").agg(F.sum("n_tokens").alias("n")).select("n", F.array(*mixture.posteriors).alias("likelihoods"))
    groups = stored(groups.coalesce(8), "trait-groups")

    def totals(rate: Column) -> list[Column]:
        return [F.coalesce(F.sum(F.col("n") * rate * F.col("likelihoods")[k]), F.lit(0.0)) for k in range(len(domains))]

    now = list(groups.agg(*totals(F.lit(1.0))).first())
    everything = sum(now)
    if not everything:
        return mixture, table
    wanted = [w * everything for w in weights]
    if keep_all:
        mixture.least = 1.0
        wanted = [w * max(have / w for have, w in zip(now, weights, strict=True) if w) for w in weights]
    sizes = [max(have, 1.0) for have in now]
    for _ in range(STEPS):
        misses = [have - want for have, want in zip(now, wanted, strict=True)]
        if max(map(abs, misses)) <= MISS * sum(wanted):
            break
        # Misses count relative to their domain, which bounds the steepest direction at one, so
        # a whole step never overshoots.
        mixture.steps.append([miss / size for miss, size in zip(misses, sizes, strict=True)])
        before, now = now, list(groups.withColumn("rate", mixture.rates("likelihoods")).agg(*totals(F.col("rate"))).first())
        if max(abs(a - b) for a, b in zip(before, now, strict=True)) <= MISS / 100 * sum(wanted):
            break  # the least rate keeps a domain above its target
    return mixture, table


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], keep_all: bool = False) -> DataFrame:
    """``docs`` with every document repeated as often as its rate says; the columns stay."""
    mixture, _ = fit_mixture(docs, labelled, targets, keep_all)
    rows = with_traits(docs.select(F.col("doc_id").cast("long"), "text", F.struct(*docs.columns).alias("row"))).drop("text")
    times = mixture.applied(rows).where("copies > 0")
    return times.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
