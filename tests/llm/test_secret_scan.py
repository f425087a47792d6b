"""The secret scan against a plain search with the same patterns. All credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from ridepulse.llm import secret_scan

PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}


def searched(text: str) -> list[tuple[str, int, int]]:
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_scan_equals_plain_search():
    random.seed(3)
    bits = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", " ", "  ", ":", "=", "'", '"', "abcdefgh", "0123456789abcdef"]
    bits += ["ABCDEF", "AKIA", "AKIAAKIA", "QWERTY1234", "İ", "ſ", "K", "é", "\n", "deadbeef", "a1b2", "ghp_"]
    found = 0
    for _ in range(20_000):
        text = "".join(random.choice(bits) for _ in range(random.randrange(14)))
        spans = searched(text)
        assert secret_scan.find_secrets(text) == spans
        found += len(spans)
    assert found > 1000


def test_tokens_count_only_with_their_checksum():
    body = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0"
    good = f"ghp_{body}{secret_scan.token_checksum(body)}"
    assert secret_scan.find_secrets(f"é {good}.") == [("token", 2, 42)]
    assert secret_scan.find_secrets(good[:-1] + ("0" if good[-1] != "0" else "1")) == []
    assert secret_scan.find_secrets(good + "x") == []
    assert [kind for kind, _, _ in secret_scan.find_secrets(f"token={good}")] == ["assign", "token"]


def test_report_of_odd_rows(spark):
    long = "word " * 400_000 + "Secret = abcdefgh1"
    texts = [None, "", "\x00", long, "AKIA" + "Q" * 12, "f" * 40, "f" * 40]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, "token:12345678", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, kind string")
    found = {r.doc_id: r for r in secret_scan.secret_report(docs.unionByName(docs.where("doc_id = 5"))).collect()}
    assert found[0].base_sha256 == found[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[3].spans == f"assign:2000000:{len(long)}" and found[3].n_assign == 1
    assert (found[4].n_access, found[5].n_hex, found[None].spans) == (1, 1, "assign:0:14")
    assert found[5].base_sha256 == hashlib.sha256(b"hex:0:40").hexdigest()
    assert secret_scan.secret_report(docs.limit(0)).count() == 0
