"""Lexical search, source divergence and the set join against brute force, on words that are made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from claustro.llm import decontamination, lexical_search, set_join, source_divergence

DOCS = "doc_id long, text string, lang string, source string, n long, item long, digest string, key string"
LOWER = {c: c + 32 for c in range(65, 91)}


def table(spark, rows: list[tuple]):
    """Documents (id, text, lang, source) with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(*r, 7, 7, "x", "x") for r in rows], DOCS)


def corpus(seed: int, count: int) -> list[tuple]:
    """Few words in many documents, some of one word, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeñé") for _ in range(rng.randint(1, 6))) for _ in range(60)] + ["Ab1", "AB1", "x-y", "ß"]
    rows = [(k, " ".join(rng.choice(words[:rng.choice((5, 64))]) for _ in range(rng.choice((1, 6, 40, 90)))), rng.choice(("en", "es", None)),
             rng.choice(("a", "b", "c", "", None))) for k in range(count)]
    return [*rows, (count, None, None, None), (count + 1, "", "de", "z"), (count + 2, " \n 12 .", "en", "a"), (count + 3, "word " * 30_000, "en", "b")]


def terms(pattern: str, text: str | None) -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER))


def best_by_brute_force(docs: dict[int, str | None], items: dict[int, str | None]) -> set[tuple]:
    counts = {d: Counter(terms(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t)) for d, t in docs.items()}
    size = {d: sum(c.values()) for d, c in counts.items()}
    documents, total = sum(n > 0 for n in size.values()), sum(size.values())
    out = set()
    for item, text in items.items():
        scores = Counter()
        for term in set(terms(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)):
            holders = [d for d in docs if counts[d][term]]
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(holders) + 1)))
            for d in holders:
                scores[d] += weight * (10 ** 9 * counts[d][term] // (1000 * counts[d][term] + 8 * (10 + 90 * size[d] * documents // total)))
        ranked = sorted((-s, d) for d, s in scores.items() if s > 0)[:10]
        out |= {(item, k + 1, d, -s) for k, (s, d) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("shares", [lexical_search.OWNER_SHARES, (0.02, 0.1, 0.4)])
def test_lexical_search_matches_brute_force(spark, shares):
    rows = corpus(1, 300)
    rng = random.Random(2)
    items = {k: " ".join(rng.choice(rows)[1][:80] for _ in range(2)) for k in range(12)} | {50: "", 51: None, 52: "nowhere"}
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {tuple(r) for r in lexical_search.best_documents(table(spark, rows), queries, shares=shares).collect()}
    assert got == best_by_brute_force({r[0]: r[1] for r in rows}, items)


def test_lexical_search_joins_rows_of_one_id_and_takes_empty_tables(spark):
    docs = table(spark, [(1, "red", None, None), (1, "fox", None, None), (2, "red", None, None), (None, "red fox", None, None), (3, "hen", None, None)])
    queries = spark.createDataFrame([(5, "red"), (5, "fox"), (None, "red")], "item_id long, text string")
    got = {tuple(r) for r in lexical_search.best_documents(docs, queries).collect()}
    assert got == best_by_brute_force({1: "red fox", 2: "red", 3: "hen"}, {5: "red fox"})
    assert lexical_search.best_documents(docs.limit(0), queries).count() == lexical_search.best_documents(docs, queries.limit(0)).count() == 0


def divergence_by_brute_force(rows: list[tuple], least: int) -> set[tuple]:
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = terms(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        sources[lang].add(source)
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    out, value = set(), lambda p, q: (p - q) ** 2 // (p + q)
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in names}
        share = {s: {t: 1 + 10 ** 9 * (counts[lang, s][t] + 2) // (total[s] + 2 * len(kept)) for t in kept} for s in names}
        whole = {t: 1 + 10 ** 9 * (sum(counts[lang, s][t] for s in names) + 2) // (sum(total.values()) + 2 * len(kept)) for t in kept}
        for s in names:
            pairs = [(-sum(value(share[s][t], share[o][t]) for t in kept), o.encode(), o) for o in names if o != s]
            most = [(-value(share[s][t], whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(most)[:10])):
                out |= {(lang, s, part, item, -v, k + 1) for k, (v, _, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("bits", [64, 5])
def test_source_divergence_matches_brute_force_also_where_digests_collide(spark, bits):
    rows = [*corpus(3, 200), (5, "again again", "en", "a"), (5, "again again", "en", "a")]
    got = [tuple(r) for r in source_divergence.source_divergence(table(spark, rows), least=8, bits=bits).collect()]
    assert len(got) == len(set(got)) and set(got) == divergence_by_brute_force(rows, 8)
    assert source_divergence.source_divergence(table(spark, rows).limit(0)).count() == 0


def components_by_brute_force(rows: dict[int, str | None]) -> set[tuple]:
    sets = {}
    for d, text in rows.items():
        words = terms(r"[^\x20\x09-\x0D]+", text)
        sets[d] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    least = {d: d for d in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    return {(d, len(s), least[d]) for d, s in sets.items()}


@pytest.mark.parametrize("largest_small", [0, 14])
def test_set_join_misses_no_link(spark, monkeypatch, largest_small):
    """Edited copies at and around the limit, small sets and large ones, with each way of finding partners."""
    monkeypatch.setattr(set_join, "cheapest_boundary", lambda sets, percent: largest_small)
    rng = random.Random(4)
    rows: dict[int, str | None] = {900: None, 901: "", 902: " \n", 903: "one two", 904: "One  two", 905: "one two three", 906: "long " * 50_000}
    for size in (5, 9, 10, 14, 15, 16, 18, 20, 40, 120):
        for _ in range(4):
            words = [rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(size)]
            for copy in range(3):
                edited = words[:]
                for _ in range(copy * size // 40 + copy // 2):
                    edited[rng.randrange(size)] = f"new{rng.randrange(99)}"
                rows[len(rows)] = " ".join(edited + ["end"] * (copy == 1))
    got = {tuple(r) for r in set_join.linked_documents(table(spark, [(d, t, None, None) for d, t in rows.items()])).collect()}
    want = components_by_brute_force(rows)
    assert got == want and sum(d != c for d, _, c in want) > 20


def test_set_join_chooses_a_boundary_and_defines_odd_rows(spark):
    rows = [(1, "a b c d e f", None, None), (None, "a b c d e f", None, None), (2, "A b c d", None, None), (2, "e f", None, None),
            (2, "e f", None, None), (3, "e f", None, None)]
    got = set_join.linked_documents(table(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, 1), (2, 2, 1), (3, 1, 3)]
    assert set_join.linked_documents(table(spark, rows).limit(0)).count() == 0


def leaks(spark, texts: dict[int, str | None], items: dict[int, str | None]) -> set[tuple]:
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, [(d, t, None, None) for d, t in texts.items()]), queries).collect()}


def test_leaks_are_found_wherever_an_item_was_changed(spark):
    """Every document whose item keeps half of its five-word windows, and no other; edits at every place, at every offset in the text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    item = [word() for _ in range(16)]
    texts, want = {}, set()
    for at in range(17):
        for offset in range(5):
            for edited in (item[:at] + [word(), word()] + item[at:], item[:at] + item[at + 2:], item[:at] + [word()] + item[at + 1:]):
                d = len(texts)
                texts[d] = " ".join([word() for _ in range(offset)] + edited + [word() for _ in range(9)])
                windows = {tuple(edited[k:k + 5]) for k in range(len(edited) - 4)}
                if sum(tuple(item[k:k + 5]) in windows for k in range(12)) >= 6:
                    want.add((d, 1))
    assert leaks(spark, texts, {1: " ".join(item)}) == want and len(want) > 100


def test_short_items_are_reported_word_for_word(spark):
    items = {1: "what is the capital of France", 2: "Who wrote it?", 3: "", 4: None, 5: "12 !", 6: "..."}
    texts = {0: "Tell me: What is the capital of France?", 1: "So what is the capital of Spain now", 2: "First line\nwho wrote it", 3: "I know who wrote it.",
             4: "It is 12.", 5: "See: 12", 6: None, 7: ""}
    assert leaks(spark, texts, items) == {(0, 1), (2, 2), (5, 5)}
    assert leaks(spark, {}, items) == leaks(spark, texts, {}) == set()


def test_bits_of_sets_never_differ_in_more_places_than_the_sets():
    rng = np.random.default_rng(12)
    for size in (0, 1, 60, 70, 500, 3000):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        for b in (a[size // 5:], np.append(a, rng.integers(0, 2**63, size // 4 + 1).astype(np.uint64)), a[:0]):
            assert set_join.differing_bits(set_join.odd_bits(a), set_join.odd_bits(b)) <= len(np.setxor1d(a, b))
