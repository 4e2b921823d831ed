"""Corpus jobs on a stored table with nulls and repeated rows, against plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from tables import data_dir
from tablelearn.llm import jobs

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r for r in jobs.documents(spark, data_dir("odd")).collect()}


def test_near_duplicate_groups(spark, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, holders = {}, defaultdict(list)
    for i, row in texts.items():
        words = WORD.findall((row.text or "").translate(lower))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    group = {i: i for i in sets}

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, own in sets.items():
        for j, common in Counter(j for shingle in own for j in holders[shingle] if j < i).items():
            if 100 * common >= 80 * (len(own) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    found = jobs.near_duplicate_documents(spark, data_dir("odd")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_counts_behind_the_fixed_rules(spark, texts):
    def counts(text: str) -> tuple:
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed

    rows = jobs.document_outliers(spark, data_dir("odd")).collect()
    want = {i: counts(row.text or "") for i, row in texts.items()}
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == want
    assert any(w[2] for w in want.values()) and any(w[3] for w in want.values()) and any(w[4] for w in want.values())
    assert not any(r.kept and r.base_failed for r in rows)


def test_mix_comes_near_its_targets(spark, texts):
    rows = jobs.source_mix(spark, data_dir("odd")).collect()
    sizes = {i: len(WORD.findall(row.text or "")) for i, row in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken, held, target = Counter(), Counter(), {}
    for r in rows:
        source = texts[r.doc_id].source
        taken[source] += r.taken
        held[source] += r["size"]
        target[source] = r.target
    # A source misses its target by less than its largest document.
    largest = {s: max(sizes[i] for i, row in texts.items() if row.source == s) for s in held}
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in held) and sum(target.values()) == pytest.approx(1.5 * sum(held.values()))
