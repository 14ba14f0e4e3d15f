"""The filter audit against a plain run of all 120 orders, over files in which smaller ids arrive later."""

import re
from itertools import permutations

from marquee.llm.filter_audit import FILTERS, audit_filters

DOCS = "doc_id long, text string, lang string, content string, n long"
LABELS = "doc_id long, quality int, toxic int, text string"


def long_text(seed: int, words: int = 120) -> str:
    return " ".join(f"w{seed}x{i}" for i in range(words))


def failed(text: str, smaller_copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)), smaller_copy]
    return "".join(letter for letter, fail in zip(FILTERS, fails, strict=True) if fail)


def brute_force(docs: list[tuple], labels: dict) -> dict:
    low = {}
    for key, text, *_ in docs:
        low[text or ""] = min(low.get(text or "", 1 << 62), key)
    want = {}
    for part in {lang or "" for _, _, lang, *_ in docs}:
        rows = [(failed(text or "", low[text or ""] < key), *labels.get(key, (0, 0))) for key, text, lang, *_ in docs if (lang or "") == part]
        removals = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left, gone = rows, []
            for step, letter in enumerate(order, 1):
                out = [r for r in left if letter in r[0]]
                redundant = sum(letter in r[0] for r in gone)
                left, gone = [r for r in left if letter not in r[0]], gone + out
                removals[letter] += len(out)
                want[part, "".join(order), step] = [len(left), len(out), redundant, sum(r[0] == letter for r in rows), sum(r[1] == 1 for r in out), sum(r[2] == 1 for r in out)]
        for (at, order, step), counts in want.items():
            if at == part:
                counts.append(removals[order[step - 1]])
    return want


def audited(spark, folder: str, labels: list[tuple], files: int = 1) -> dict:
    stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", files).parquet(folder)
    rows = audit_filters(stream, spark.createDataFrame(labels, LABELS), shelves=3).collect()
    return {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in rows}


def test_every_order_when_smaller_ids_arrive_later(spark, scratch):
    texts = [long_text(1), long_text(2), long_text(3).upper(), long_text(4) + " #", "w " * 150, "short", "", None, "É" * 9, long_text(1) + " "]
    docs = [(100 - i, texts[i * 7 % len(texts)], ["fr", "en", None, ""][i % 4], "x", 1) for i in range(60)]
    labels = [(100 - i, *[(1, 0), (0, 1), (1, 1), (None, None)][i % 4], "x") for i in range(0, 60, 2)]
    for at in range(0, 60, 20):
        spark.createDataFrame(docs[at : at + 20], DOCS).coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
    assert audited(spark, f"{scratch}/docs", labels) == brute_force(docs, {key: marks for key, *marks, _ in labels})


def test_null_and_shared_ids(spark, scratch):
    """Rows without an id come first together; copies that share the smallest id are no duplicates of each other."""
    text = long_text(5)
    docs = [(None, text, "a", None, None), (None, text, "a", None, None), (3, text, "a", None, None), (7, long_text(6), "a", None, None), (7, long_text(6), "a", None, None)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{scratch}/docs")
    got = audited(spark, f"{scratch}/docs", [])
    assert got["a", "EABCD", 1] == [4, 1, 0, 1, 0, 0, 120]


def test_no_documents(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/docs")
    assert audited(spark, f"{scratch}/docs", []) == {}
