"""The filter audit against a plain count over all orders, on small made-up rows."""

from __future__ import annotations

import itertools
import random
import re

from geomarts.llm.audit import count_failures, failure_counts, outcomes
from geomarts.llm.jobs import audit_filters

SCHEMA = "doc_id long, text string, lang string, part string, n long"


def failures(rows) -> list[set[str]]:
    """The filters that each row fails, decided one row at a time."""
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {"A"} if len(words) < 100 else set()
        own |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        own |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        own |= {"D"} if re.search("[#$%&*|]", text) else set()
        smaller = [other for other, same, *_ in rows if (same or "") == text and other is not None and (doc_id is None or other < doc_id)]
        found.append(own | ({"E"} if smaller else set()))
    return found


def plain_outcomes(rows, good: set, toxic: set) -> dict:
    fails, out = failures(rows), {}
    for part in {row[2] or "" for row in rows}:
        own = [(row[0], f) for row, f in zip(rows, fails, strict=True) if (row[2] or "") == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                removed_in_all[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in f for _, f in own) - len(removed), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed),
                ]
        for (own_part, order, step), row in out.items():
            if own_part == part:
                row.append(removed_in_all[order[step - 1]])
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    texts = [" ".join(word() for _ in range(rng.choice([40, 99, 100, 130]))) for _ in range(30)]
    texts += [texts[0].upper(), texts[1] + " 100%", "a\n" * 120, "É " * 99 + "\x0bé", "#", "", None]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None]), "x", 1) for i in rng.sample(range(1000), 200)]
    return [*rows, rows[0], rows[0], (rows[1][0], rows[0][1], "en", "x", 1), (None, texts[2], "en", "x", 1), (None, "alone", "en", "x", 1)]


def as_dict(df) -> dict:
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in df.collect()}


def test_smaller_ids_in_later_files_take_counts_back(spark, tmp_path):
    rows = made_up_rows()
    good, toxic = {r[0] for r in rows[::3] if r[0] is not None}, {r[0] for r in rows[::4] if r[0] is not None}
    labels = [(i, int(i in good), int(i in toxic)) for i in good | toxic] + [(None, 1, 1), (rows[5][0], None, None)]
    labels = spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int")
    arrived, folder = str(tmp_path / "arrived"), str(tmp_path / "audit")
    ordered = sorted(rows, key=lambda row: -(row[0] or 0))  # larger ids arrive first
    for start in range(0, len(rows), 60):
        spark.createDataFrame(ordered[start : start + 60], SCHEMA).coalesce(1).write.mode("append").parquet(arrived)
        docs = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(arrived)
        count_failures(docs, labels, folder)
        if start in (0, 180):
            assert as_dict(outcomes(failure_counts(spark, folder))) == plain_outcomes(ordered[: start + 60], good, toxic)
    count_failures(docs, labels, folder)  # nothing new
    assert as_dict(outcomes(failure_counts(spark, folder))) == plain_outcomes(rows, good, toxic)


def test_audit_of_a_folder_in_several_batches(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert as_dict(audit_filters(spark, str(tmp_path), files_per_batch=2)) == plain_outcomes(rows, set(), set())


def test_no_documents_give_no_parts(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert audit_filters(spark, str(tmp_path)).count() == 0
