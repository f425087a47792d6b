"""Collocations against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from ridepulse.llm import collocations


def plain_collocations(rows: list[tuple], top: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= 30}
        inner = [(p[i : i + k], a) for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)]
        covered = {p for p, a in inner if 100 * a >= 80 * own[p]}
        rated = []
        for phrase in candidates.keys() - covered:
            a = own[phrase]
            score, k = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
            rated.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rated)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    words = ["a", "B", "the", "\x00", "\x01", "a\x00", "a\x01", "é", "漢字", "x" * 300, "of", "state"]
    gaps = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", " \r\n"]
    texts = ["".join(random.choice(words) + random.choice(gaps) for _ in range(random.randrange(400))) for _ in range(150)]
    rows = [(random.choice([None, "en", "en", "fr", "und"]), t, "clash", 1) for t in texts]
    return rows + rows[:20] + [("en", None, "", 1), ("en", "", "", 1), (None, " \t.", "", 1), ("fr", "of the state " * 100_000 + "of, state", "", 1)]


@pytest.mark.parametrize("group", [collocations.GROUP, 500])
def test_collocations_equal_plain_counts(spark, rows, monkeypatch, group):
    monkeypatch.setattr(collocations, "GROUP", group)
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string, n int").repartition(3)
    expected = plain_collocations([r[:2] for r in rows], 150)
    assert len(expected) > 200
    assert sorted(tuple(r) for r in collocations.collocations(docs, 150).collect()) == expected


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
