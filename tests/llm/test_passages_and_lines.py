"""Benchmark passages and line rules against plain Python over the same texts."""

import re
from collections import Counter

from viatico.llm import decontamination, line_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def brute_passages(text, items, window):
    found, hit, ids = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for at in range(len(found) - size + 1):
                if found[at:at + size] == w[i:i + size]:
                    hit |= set(range(at, at + size))
                    ids.add(str(item))
    return len(found), hit, sorted(ids)


def test_passages_match_plain_search(spark, odd_docs, no_docs, odd_texts):
    items = [(1, odd_texts[12]), (2, "LICENSE 42"), (3, None), (4, "..."), (10, odd_texts[12]), (5, "same line here " * 5),
             (6, "nulls around HERE"), (7, "x" * 3000), (8, "the")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    small = odd_docs.filter("length(text) < 20000 or text is null")
    for block_bytes in (1 << 20, 900):
        rows = decontamination.find_passages(small, benchmark, block_bytes=block_bytes).collect()
        assert len(rows) == small.count()
        for r in rows:
            n, hit, ids = brute_passages(texts[r.doc_id], items, 10)
            assert (r.n_words, r["items"]) == (n, ids)
            assert {i for s in r.spans for i in range(s.start, s.end)} == hit
            assert sum(s.end - s.start for s in r.spans) == len(hit)
    kept = decontamination.drop_contaminated(small, benchmark, block_bytes=900)
    assert kept.columns == small.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in rows if not r["items"])
    assert decontamination.find_passages(no_docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(small, benchmark.limit(0)).count() == small.count()


def test_measures_match_plain_python(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for r in line_rules.judge(odd_docs).collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeated = {j for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
    assert line_rules.judge(no_docs).count() == 0


def test_boilerplate_lines_deplete_documents(spark):
    menu = " ".join(f"menu{c}" for c in "abcdefghijklmnopqrstuvwxyz")
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = lambda i: " ".join(f"w{letters[i]}{a}{b}" for a in letters[:6] for b in letters[:5])
    rows = [(i, "a", f"{menu}\n{own(i)}") for i in range(6)]
    rows += [(10 + i, "a", f"{menu.upper()} {i}\nshort") for i in range(3)]
    rows += [(20, "b", f"{menu}\nother words")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: (r.removed_words, r.kept) for r in line_rules.judge(docs, max_documents=5).collect()}
    assert all(got[i] == (26, True) for i in range(6))
    assert all(got[10 + i] == (27, False) for i in range(3))
    assert got[20] == (0, True)


def test_frequent_lines_are_a_share_of_the_host(spark):
    own = lambda i: " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{c}" for c in "abcdefghijklmnopqrstuvwxyz")
    rows = [(i, "big", "Home | About us\n" * (i < 60) + own(i) + "\nSee also" * (i < 30)) for i in range(400)]
    rows += [(1000, "tiny", "Home | About us\n" + own(1)), (1001, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    want = {i: text and text.replace("Home | About us\n", "") if host == "big" else text for i, host, text in rows}
    judged = line_rules.judge(docs).collect()
    assert {r.doc_id: r.clean_text for r in judged} == want
    assert {r.doc_id for r in judged if r.removed_words} == set(range(60))
    cleaned = line_rules.remove_repeated_lines(docs)
    assert cleaned.columns == docs.columns and {r.doc_id: r.text for r in cleaned.collect()} == want
