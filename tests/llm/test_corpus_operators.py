"""Corpus operators against plain-Python versions, on small rows with nulls, empty and repeated texts."""

import re
import time
import zlib
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from marquee.llm import id_coder, licenses
from marquee.llm.decontaminate import align, benchmark_leaks
from marquee.llm.html_text import extract_text, render
from marquee.llm.licenses import scan_licenses
from marquee.llm.line_dedup import remove_similar_lines
from marquee.llm.ngram_join import SKETCH_WORDS, near_duplicates, sketches
from marquee.llm.quality_rules import judge_quality
from marquee.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, text_a string, n_removed string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passage(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, periodic text, nulls, and columns named like the operators' own."""
    long = passage(1, 400)
    texts = [
        long, long, long.replace("w", "W", 40), long + " tail", passage(2, 60) + "\n" + passage(3, 40), passage(4, 30) + "\n" + passage(3, 40) + "\n\n" + passage(5, 9),
        "", None, " \t\n", "a", "a " * 70, "é" * 80 + " ü ö", passage(6, 30) + " " + long[300:900], "\n".join([passage(7, 12)] * 3), "x" * 3000, "x" * 3000 + " y",
    ]
    rows = [(i, text, None, "s" if i % 3 else None, None, 5, "other", "other") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, passage(8, 80), None, None, None, None, None, None)], SCHEMA)


def texts_of(docs) -> list[tuple]:
    return sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: -1 if r[0] is None else r[0])


def order(key) -> int:
    return -1 if key is None else key


def test_repeated_passages_go_once_seen(docs):
    texts, first = [(k, WORD.findall(t)) for k, t in texts_of(docs)], {}
    for k, words in texts:
        for i in range(len(words) - 19):
            first.setdefault(tuple(words[i : i + 20]), (k, i))
    want = {}
    for k, words in texts:
        gone = {j for i in range(len(words) - 19) if first[tuple(words[i : i + 20])] != (k, i) for j in range(i, i + 20)}
        want[k] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()} == want


def runs(text: str, size: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups(docs, size, percent):
    sets = {k: runs(t, size) for k, t in texts_of(docs)}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b], key=order)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()} == {k: (len(s), group[k]) for k, s in sets.items()}


def test_sketches_differ_in_no_more_bits_than_their_sets():
    rng = np.random.default_rng(2)
    for common, own in ((300, 3), (300, 40), (0, 900), (5, 0)):
        both, a, b = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (common, own, own))
        hashes = np.concatenate([both, a, both, b])
        pair = sketches(np.repeat([0, 1], common + own), hashes, 2).reshape(2, SKETCH_WORDS)
        differ = int(np.bitwise_count(pair[0] ^ pair[1]).sum())
        assert differ <= 2 * own and (own > 40 or differ >= 1.7 * own)


@pytest.mark.parametrize("fewest", [1, 2])
def test_similar_lines_go_once_seen(docs, fewest):
    earlier, want = [], {}
    for k, text in texts_of(docs):
        lines, kept = re.findall(r"[^\n]*\n|[^\n]+$", text), []
        for line in lines:
            mine = runs(line, 5)
            if len(WORD.findall(line)) < fewest or not any(100 * len(mine & s) >= 80 * len(mine | s) for s in earlier):
                kept.append(line)
            if len(WORD.findall(line)) >= fewest:
                earlier.append(mine)
        want[k] = (len(lines), len(lines) - len(kept), "".join(kept))
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_similar_lines(docs, fewest_words=fewest).collect()} == want


def test_repeated_lines_of_one_word_go(spark):
    rows = spark.createDataFrame([(1, "今日は天気がいい。\none"), (2, "two\n今日は天気がいい。\n\n")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_similar_lines(rows).collect()} == {1: "今日は天気がいい。\none", 2: "two\n\n"}


def test_quality_counts_and_verdicts(docs):
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(found) == 17 and found[7].n_words == 0 and found[7].base_failed
    assert found[10].n_repeat_words == 70 and not found[10].kept
    assert found[13].n_dup_lines == 2 and found[0].kept and found[None].kept


def test_licenses_by_text_and_by_notice(spark):
    rows = [(1, "Released under the MIT Licence."), (2, None), (3, ""), (None, "x\n(Licensed under CC BY-NC 4.0)\n"), (4, "the mit of it")]
    found = {r.doc_id: (r.text_license, r.notice_licenses) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (None, ["MIT"]), 2: (None, []), 3: (None, []), None: (None, ["CC-BY-NC-4.0"]), 4: (None, [])}


def test_whole_licenses_with_and_without_title(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    texts = {f.stem: f.read_text(encoding="utf-8") for f in folder.glob("*.txt")}
    titles = {"MIT": ["MIT License", "The MIT License (MIT)"], "BSD-3-Clause": ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'], "ISC": ["ISC License"], "Zlib": ["zlib License"]}
    rows = [*texts.items(), *((name, f"{title}\n\nCopyright (c) 2020 A. Name\n\n{texts[name]}") for name, some in titles.items() for title in some)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.text_license for r in scan_licenses(docs).collect()} == {i: name for i, (name, _) in enumerate(rows)}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)


def test_ids_survive_the_coder_and_damage_shows():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(1, int), rng.integers(0, 65535, 5000), rng.zipf(1.5, 9000) % 49408, np.arange(4096) % 5):
        payload, lengths, sums = id_coder.encode(ids)
        assert (id_coder.decode(payload, lengths, sums, len(ids)) == ids).all()
    with pytest.raises(ValueError):
        id_coder.decode(payload, lengths, sums ^ np.uint32(1), len(ids))


def test_token_files_match_whole_text_encoding(spark, docs, tmp_path):
    import os

    from tokenizers import Tokenizer

    from marquee.llm.token_files import read_token_files, write_token_files

    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    write_token_files(docs, str(tmp_path / "ids"), definition, end_id=2)
    found = {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in read_token_files(spark, str(tmp_path / "ids")).collect()}
    start, want = 0, {}
    for k, text in texts_of(docs):
        ids = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids + [2]
        want[k] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert found == want


def test_pipeline_judges_rows_without_an_id_one_by_one(spark, tmp_path):
    """Made-up texts without ids: a poor one, a leak and a near copy go, and the two others are packed whole."""
    good, other, item = passage(31, 300), passage(32, 200), passage(33, 40)
    rows = [(None, text, "s", len(text)) for text in (good, good + " tail", other, "too short", passage(34, 200) + " " + item)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = " ".join(r.text for r in packed).replace("<|endoftext|>", " ").split()
    assert sorted(set(found)) in [sorted(set(f"{text} {other}".split())) for text in (good, good + " tail")]
    assert len(found) in (500, 501) and [i for r in packed for i in r.doc_ids] == [None, None]


def test_benchmark_items_are_found_in_edited_form(spark):
    item = passage(11, 40)
    edited = item.split()
    edited[9], edited[22] = "new", "words"
    rows = [(1, passage(12, 50) + " " + item), (2, " ".join(edited)), (3, passage(13, 200)), (4, " ".join(item.split()[:8])), (5, None), (None, item)]
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found == {(1, 7): 1.0, (2, 7): 36 / 40, (None, 7): 1.0}
    assert align(np.array([1, 2, 3]), np.array([9, 1, 2, 3])) == (3, 4)


def test_items_with_a_common_opening_are_all_found(spark):
    opening = passage(41, 16)
    items = spark.createDataFrame([(i, f"{opening} {passage(50 + i, 4)}") for i in range(9)], "item_id long, text string")
    ending = passage(53, 4).split()
    docs = spark.createDataFrame([(1, f"{passage(42, 30)} {opening} changed {' '.join(ending[1:])}")], "doc_id long, text string")
    found = {r.item_id: r.score for r in benchmark_leaks(docs, items).collect()}
    assert found[3] == 18 / 20 and set(found) == set(range(9))


def test_page_layout(spark):
    page = "<title>T</title><h1>A &amp; b</h1><p>One<p hidden>no<ul><li>x<li>y</ul><table><tr><th>Name<th>N<tr><td>Long name<td>1</table><script>var a='<p>'</script>end"
    assert render(page) == "A & b\n\nOne\n\n- x\n- y\n\nName       N\nLong name  1\n\nend"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, None, "<b")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(rows).collect()}[2] == ""


def test_cells_keep_their_lines_and_columns():
    page = "<table><tr><td colspan=2>wide heading<td>C<tr><td><p>a</p><pre>x  y\n  z</pre><td>b<td><table><tr><td>1<td>2<tr><td>3<td>4</table><tr><td>d<td colspan=x>e<td>f</table>"
    assert render(page) == "wide heading  C\na     b       1  2\n              3  4\nx  y\n  z\nd     e       f"


def test_unmatched_end_tags_take_linear_time():
    started = time.process_time()
    assert render("<b>x</i>" * 100_000) == "x" * 100_000
    assert time.process_time() - started < 30


def test_rows_without_ids_are_judged_alone(spark):
    """Two unrelated texts, each with a copy that has no id, form two groups; a licence is reported for its own row only."""
    a, b = passage(61, 200), passage(62, 200)
    mit = (Path(licenses.__file__).parent / "license_texts" / "MIT.txt").read_text()
    rows = spark.createDataFrame([(1, a), (None, a + " x"), (2, b), (None, b + " y"), (None, mit), (3, None)], "doc_id long, text string")
    found = sorted((r.n_shingles, order(r.doc_id), order(r.component_id)) for r in near_duplicates(rows).collect() if r.n_shingles in (196, 197))
    assert found == [(196, 1, -1), (196, 2, -1), (197, -1, -1), (197, -1, -1)]
    assert near_duplicates(rows.filter("doc_id = 1 OR text LIKE '% y' OR doc_id = 2")).filter("doc_id = 1").first().component_id == 1
    assert sorted(map(str, (r.text_license for r in scan_licenses(rows).collect()))) == ["MIT", *["None"] * 5]


def test_head_without_end_tag_hides_no_text():
    for opening in ("<p>", "", "<img alt=''>", "<a href='x'>"):
        assert render(f"<html><head>\n<meta charset='utf-8'><title>T</title>\n<style>p {{}}</style>{opening}Hello</html>") == "Hello"
    assert render("<head><noscript><p>no</p></noscript><title>T</title></head><body>Hello") == "Hello"


