"""Toxicity scores from two class-conditional Kneser-Ney models.

Both models predict each letter of a word from the letters before it. They count toxic and
ordinary texts apart, and back off to counts that they share, so a rare expression gets its
weight from what is known of its parts. Whole words are counted too, and their letters stand
in for one more occurrence. A text is judged by the words whose toxic likelihood stands out most
against the ordinary one, and by how many of its words stand out.

The models are tables keyed by gram or word. What a word says depends on nothing but the word, so
every distinct word is scored once, in chunks of words that look up their grams. Texts stay where
they are read: what frequent words say is handed to every task, and only the other words of a text
are joined with their scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.storage import stored
from geomarts.llm.texts import _LOWER, flat_bytes, slices, space_bytes, word_codes

#: Letters (bytes) of an n-gram, at most 7, and the discount taken from every count.
ORDER = 6
DISCOUNT = 0.75
#: Grams of so many letters are few. They are written, so that longer ones are planned without the steps before them.
KEPT = 3
#: Bytes of distinct words that are scored together, about.
CHUNK_BYTES = 1 << 20
#: A word is frequent if it makes up one in so many of all words, so there are no more frequent words than that.
FREQUENT = 1 << 22
#: Labelled rows on which the weights of the features are fitted, at most.
FIT_ROWS = 20_000

#: What a word's letters can say for or against it at most, and the ratio from which it is striking.
LETTERS = 2.5
STRIKING = 3.0

#: What a text is judged by: its three words that stand out most, all its letters, and the
#: number (as a logarithm) and share of its striking words.
FEATURES = ("first", "second", "third", "whole", "striking", "share")

_FLUSH = 1_000_000
_HELD_BYTES = 16 << 20
#: Marks the key of a history, which stands for any letter not seen after it.
_HISTORY = 1 << 62
#: Marks the key of a whole word.
_WORD = 1 << 63


def _grams(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each letter with the letters before it in its word, the word starts, and the texts' first words.

    A gram holds up to ``order`` bytes, the last letter lowest. One that reaches back to the
    start of its word has a space in front.
    """
    data, starts = flat_bytes(batch.column("text"))
    space = space_bytes()[data]
    first = ~space
    first[1:] &= space[:-1]
    first[starts[:-1][starts[:-1] < len(data)]] = True
    first &= ~space
    letters = _LOWER[data[~space]].astype(np.uint64)
    begins = np.flatnonzero(first[~space])
    texts = np.searchsorted(np.flatnonzero(first), starts)
    lengths = np.diff(np.append(begins, len(letters)))
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    grams = letters.copy()
    for back in range(1, order):
        earlier = np.zeros(len(letters), np.uint64)
        earlier[back:] = letters[:-back] if back < len(letters) else 0
        earlier[place < back] = 0
        earlier[place == back - 1] = 32
        grams |= earlier << np.uint64(8 * back)
    return grams, begins, texts


def _words(batch: pa.RecordBatch) -> np.ndarray:
    """The key of each word, in the order of the word starts of ``_grams``."""
    return word_codes(*flat_bytes(batch.column("text")), space_bytes())[0] | np.uint64(_WORD)


def _counts(order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def summed(keys: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, at = np.unique(keys, return_inverse=True)
            return keys, np.bincount(at, toxic).astype(np.int64), np.bincount(at, ordinary).astype(np.int64)

        def merged() -> pa.RecordBatch:
            keys, toxic, ordinary = summed(*(np.concatenate(own) for own in zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(ordinary)], ["gram", "toxic", "ordinary"])

        for batch in batches:
            for part in slices(batch):
                grams, begins, texts = _grams(part, order)
                if not len(grams):
                    continue
                label = part.column("toxic").to_numpy(zero_copy_only=False)
                words = np.repeat(label, np.diff(texts))
                label = np.concatenate([np.repeat(words, np.diff(np.append(begins, len(grams)))), words])
                held.append(summed(np.concatenate([grams, _words(part)]), label, 1 - label))
                if sum(len(own[0]) for own in held) > _FLUSH:
                    yield merged()
                    held.clear()
        if held:
            yield merged()

    return run


def _shared(grams: DataFrame, order: int) -> DataFrame:
    """(gram, p) of every gram of ``order`` letters: its smoothed share after its history, in all texts.

    Below the longest order a gram counts by how many letters go before it. Grams at the start
    of a word have nothing before them and count as often as they occur.
    """
    mask = (1 << 8 * order) - 1
    whole = F.col("gram") <= mask
    counts = grams.groupBy(F.col("gram").bitwiseAND(F.lit(mask)).alias("gram")).agg(F.sum(F.when(whole, F.col("n")).otherwise(1)).alias("n"))
    if order == 1:
        counts = stored(counts, "toxic-letters")
        total = counts.agg(F.sum("n")).first()[0] or 1
        return counts.select("gram", ((F.col("n") + 1) / (total + 256)).alias("p"))
    if order == KEPT:
        counts = stored(counts, "toxic-letters")
    history = F.shiftright("gram", 8)
    after = counts.groupBy(history.alias("history")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    shorter = _shared(counts, order - 1).withColumnRenamed("gram", "shorter")
    shares = (
        counts.withColumn("history", history)
        .withColumn("shorter", F.col("gram").bitwiseAND(F.lit(mask >> 8)))
        .join(after, "history")
        .join(shorter, "shorter")
        .select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("p")) / F.col("total")).alias("p"))
    )
    return stored(shares, "toxic-letter-shares") if order == KEPT else shares


def _model(counts: DataFrame, order: int) -> DataFrame:
    """(key, ratio, toxic, ordinary): what is known of seen grams, histories and words.

    ``ratio`` is the log-likelihood ratio of a gram, or of any other letter after a history.
    Words have their counts instead.
    """
    words = counts.where("gram < 0").select(F.col("gram").alias("key"), F.lit(0.0).alias("ratio"), "toxic", "ordinary")
    counts = counts.where("gram >= 0")
    history = F.shiftright("gram", 8)
    after = counts.groupBy(history.alias("history")).agg(
        *[F.sum(c).alias(f"{c}_total") for c in ("toxic", "ordinary")],
        *[F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_kinds") for c in ("toxic", "ordinary")],
    )

    def rest(c: str) -> Column:
        return F.when(F.col(f"{c}_total") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_total")).otherwise(1.0)

    def share(c: str) -> Column:
        own = F.greatest(F.col(c) - F.lit(DISCOUNT), F.lit(0.0)) / F.greatest(F.col(f"{c}_total"), F.lit(1))
        return own + rest(c) * F.col("p")

    shorter = _shared(counts.select("gram", (F.col("toxic") + F.col("ordinary")).alias("n")), order - 1).withColumnRenamed("gram", "shorter")
    seen = (
        counts.withColumn("history", history)
        .withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1)))
        .join(after, "history")
        .join(shorter, "shorter")
        .select(F.col("gram").alias("key"), F.log(share("toxic") / share("ordinary")).alias("ratio"))
    )
    other = after.select(F.col("history").bitwiseOR(F.lit(_HISTORY)).alias("key"), F.log(rest("toxic") / rest("ordinary")).alias("ratio"))
    none = F.lit(0).cast("long")
    return seen.unionByName(other).select("key", "ratio", none.alias("toxic"), none.alias("ordinary")).unionByName(words)


def _parts(texts: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in texts.to_batches():
        yield from slices(batch)


def _needed(order: int):
    """The keys that a chunk's words look up, each once."""

    def run(texts: pa.Table) -> pa.Table:
        parts = list(_parts(texts))
        grams = np.unique(np.concatenate([np.unique(_grams(part, order)[0]) for part in parts]))
        words = np.unique(np.concatenate([np.unique(_words(part)) for part in parts]))
        keys = np.concatenate([grams, np.unique(grams >> np.uint64(8)) | np.uint64(_HISTORY), words])
        return pa.table({"chunk": np.full(len(keys), texts.column("chunk")[0].as_py(), np.int64), "key": keys.view(np.int64)})

    return run


class _Known:
    """What the models hold for a chunk's keys; ``odds`` are those of a word to be from a toxic text."""

    def __init__(self, found: pa.Table, odds: float):
        self.odds = odds
        keys = found.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.ratios = np.append(found.column("ratio").to_numpy()[order], np.nan)
        self.toxic, self.ordinary = (np.append(found.column(c).to_numpy()[order], 0) for c in ("toxic", "ordinary"))

    def at(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or the last place."""
        places = np.searchsorted(self.keys, keys)
        places[self.keys[places] != keys] = len(self.keys) - 1
        return places

    def letters(self, grams: np.ndarray) -> np.ndarray:
        """The ratio of each gram; 0 where neither it nor its history was seen."""
        ratio = self.ratios[self.at(grams)]
        missing = np.flatnonzero(np.isnan(ratio))
        ratio[missing] = np.nan_to_num(self.ratios[self.at(grams[missing] >> np.uint64(8) | np.uint64(_HISTORY))])
        return ratio

    def words(self, words: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The log-likelihood ratio of each word, from its counts and the ratio of its letters.

        The letters count as one occurrence, dealt to both sides by their ratio, so they alone
        decide on a word that was never seen.
        """
        at = self.at(words)
        odds = self.odds * np.exp(np.clip(letters, -LETTERS, LETTERS))
        return np.log((self.toxic[at] + odds / (1 + odds)) / (self.ordinary[at] + 1 / (1 + odds)) / self.odds)


def _features(batch: pa.RecordBatch, order: int, known: _Known) -> np.ndarray:
    """For each text: the values of FEATURES."""
    out = np.zeros((batch.num_rows, len(FEATURES)))
    grams, begins, texts = _grams(batch, order)
    if not len(grams):
        return out
    lengths = np.diff(np.append(begins, len(grams)))
    sums = np.add.reduceat(known.letters(grams), begins)
    words = known.words(_words(batch), sums)
    filled = np.flatnonzero(np.diff(texts))
    first = texts[filled]
    which = np.repeat(np.arange(len(filled)), np.diff(texts)[filled])
    striking = np.add.reduceat((words >= STRIKING).astype(np.int64), first)
    for k in range(3):
        top = np.maximum.reduceat(words, first)
        out[filled, k] = top
        at = np.flatnonzero(words == top[which])
        words[at[np.unique(which[at], return_index=True)[1]]] = 0
    out[filled, 3] = np.add.reduceat(sums, first) / np.add.reduceat(lengths, first)
    out[filled, 4] = np.log1p(striking)
    out[filled, 5] = striking / np.diff(texts)[filled]
    return out


def _fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps with a small penalty.

    The penalty is on features of equal spread, so that it doesn't depend on their units.
    """
    mean, spread = (x.mean(0), x.std(0) + 1e-9) if len(x) else (0.0, np.ones(x.shape[1]))
    x = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    own = w[:-1] / spread
    return np.append(own, w[-1] - np.sum(own * mean))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, n, text) of the words of all texts, most of them summed up."""
    held: list[pa.Table] = []

    def merged() -> Iterator[pa.RecordBatch]:
        words = pa.concat_tables(held)
        held.clear()
        keys, at, to = np.unique(words.column("key").to_numpy(), return_index=True, return_inverse=True)
        n = np.bincount(to, words.column("n").to_numpy()).astype(np.int64)
        yield from pa.table({"key": keys, "n": n, "text": words.column("text").take(pa.array(at))}).to_batches()

    for batch in batches:
        for part in slices(batch):
            letters, begins, _ = _grams(part, 1)
            if not len(letters):
                continue
            keys, at, n = np.unique(_words(part), return_index=True, return_counts=True)
            lengths = np.diff(np.append(begins, len(letters)))[at]
            ends = np.cumsum(lengths)
            data = letters[np.arange(ends[-1]) + np.repeat(begins[at] - ends + lengths, lengths)].astype(np.uint8)
            text = pa.Array.from_buffers(pa.string(), len(keys), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)])
            held.append(pa.table({"key": keys.view(np.int64), "n": n, "text": text}))
            if sum(words.nbytes for words in held) > _HELD_BYTES:
                yield from merged()
    if held:
        yield from merged()


def _judged(order: int, odds: float):
    """What each word of a chunk says, and the sum of what its letters say."""

    def run(words: pa.Table, found: pa.Table) -> pa.Table:
        known = _Known(found, odds)
        x = np.concatenate([_features(part, order, known) for part in _parts(words)]) if len(words) else np.zeros((0, len(FEATURES)))
        letters = x[:, FEATURES.index("whole")] * pc.binary_length(words.column("text")).to_numpy()
        return pa.table({"key": words.column("key"), "n": words.column("n"), "says": x[:, 0], "letters": letters})

    return run


def _word_scores(docs: DataFrame, model: DataFrame, order: int, odds: float) -> DataFrame:
    """(key, n, says, letters) of every distinct word: how often it occurs and what it and its letters say."""
    words = docs.select("text").mapInArrow(_vocabulary, "key long, n long, text string")
    words = stored(words.groupBy("key").agg(F.sum("n").alias("n"), F.first("text").alias("text")), "toxic-words", "zstd")
    size = words.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = words.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(size // CHUNK_BYTES + 1))).repartition("chunk")
    found = dealt.groupBy("chunk").applyInArrow(_needed(order), "chunk long, key long").join(model, "key")
    scores = dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(_judged(order, odds), "key long, n long, says double, letters double")
    return stored(scores, "toxic-word-scores", "zstd")


def _read(frequent: pa.Table):
    """For each text: what its frequent words say together, and the keys of its other words."""
    order = np.argsort(frequent.column("key").to_numpy())
    keys, says, letters = (np.append(frequent.column(c).to_numpy()[order], 0) for c in ("key", "says", "letters"))

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, starts = flat_bytes(batch.column("text"))
        codes, texts = word_codes(data, starts, space_bytes())
        codes = (codes | np.uint64(_WORD)).view(np.int64)
        at = np.searchsorted(keys[:-1], codes)
        known = keys[at] == codes
        text = np.repeat(np.arange(batch.num_rows), np.diff(texts))

        def total(which: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(text[which], values, minlength=batch.num_rows)

        own, place = says[at[known]], text[known]
        ranked = np.lexsort((-own, place))
        begins = np.searchsorted(place[ranked], np.arange(batch.num_rows + 1))
        top = ranked[np.arange(len(ranked)) - begins[place[ranked]] < 3]
        lists = lambda which, values: pa.ListArray.from_arrays(np.append(0, np.cumsum(np.bincount(which, minlength=batch.num_rows))).astype(np.int32), values)
        filled = np.append(0, np.cumsum(~space_bytes()[data]))
        columns = {
            "row": batch.column("row"),
            "doc_id": batch.column("doc_id"),
            "n_words": np.diff(texts),
            "n_letters": np.diff(filled[starts]),
            "striking": total(known, says[at[known]] >= STRIKING).astype(np.int64),
            "letters": total(known, letters[at[known]]).astype(float),
            "top": lists(place[top], own[top]),
            "others": lists(text[~known], codes[~known]),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield read(part)

    return run


def _text_features(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(doc_id, one column for each feature) of every text, from what its words say."""
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent = words.where(F.col("n") >= total / FREQUENT).select("key", "says", "letters").toArrow()
    columns = "row long, doc_id long, n_words long, n_letters long, striking long, letters double, top array<double>, others array<long>"
    texts = stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_read(frequent), columns), "toxic-texts", "zstd")
    others = (
        texts.select("row", F.explode("others").alias("key"))
        .join(words.select("key", "says", F.col("letters").alias("more")), "key")
        .groupBy("row")
        .agg(F.collect_list("says").alias("said"), F.sum("more").alias("more"))
    )
    said = F.coalesce("said", F.array().cast("array<double>"))
    ranked = texts.drop("others").join(others, "row", "left").select(
        "doc_id",
        F.slice(F.sort_array(F.concat("top", said), asc=False), 1, 3).alias("top"),
        (F.col("striking") + F.size(F.filter(said, lambda x: x >= STRIKING))).alias("found"),
        ((F.col("letters") + F.coalesce("more", F.lit(0.0))) / F.greatest("n_letters", F.lit(1))).alias("whole"),
        F.greatest("n_words", F.lit(1)).alias("n_words"),
    )
    first, second, third = (F.coalesce(F.get("top", F.lit(k)), F.lit(0.0)) for k in range(3))
    none = F.lit(0.0)
    values = (first, F.greatest(second, none), F.greatest(third, none), F.col("whole"), F.log1p("found"), F.col("found") / F.col("n_words"))
    return ranked.select("doc_id", *[value.alias(name) for name, value in zip(FEATURES, values)])


def toxicity_scores(docs: DataFrame, labels: DataFrame, order: int = ORDER, fit_rows: int = FIT_ROWS) -> DataFrame:
    """(doc_id, score) of every text: how likely it is toxic, from 0 to 1.

    ``labels`` (doc_id, toxic) names the texts to learn from. The counts cover all of them but
    for a fifth, on which the weights of the features are fitted (``fit_rows`` rows at most).
    Labels that are null are not used. Without any labels every score is 0.5.

    Null and empty texts get the score of a text without any sign of toxicity. Rows with a null
    or repeated doc_id are scored like all others. Further columns of both tables are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labels = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = docs.join(labels, "doc_id")
    fitting = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    counts = known.where(~fitting).select("text", "toxic").mapInArrow(_counts(order), "gram long, toxic long, ordinary long")
    counts = stored(counts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "toxic-grams")
    toxic, ordinary = counts.where("gram < 0").agg(F.sum("toxic"), F.sum("ordinary")).first()
    odds = ((toxic or 0) + 1) / ((ordinary or 0) + 1)
    words = _word_scores(docs, stored(_model(counts, order), "toxic-model"), order, odds)
    features = stored(_text_features(docs, words), "toxic-features")
    rows = features.join(labels.where(fitting), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(fit_rows).toArrow()
    weights = _fitted(np.column_stack([rows.column(c).to_numpy() for c in FEATURES]), rows.column("toxic").to_numpy()).tolist()
    total = sum((F.col(c) * w for c, w in zip(FEATURES, weights)), F.lit(weights[-1]))
    return features.select("doc_id", (1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))))).alias("score"))
