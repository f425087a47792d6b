"""Vector codes against plain k-means in integers."""

from __future__ import annotations

import numpy as np
import pytest
from ridepulse.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label string, code string, near int"


def plain_codes(rows: list[tuple]) -> tuple[dict, np.ndarray]:
    usable = sorted((r[0], r[2], r[1]) for r in rows if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all())
    parts = np.array([np.floor(4096 * np.array(v)).astype(int) for _, _, v in usable]).reshape(len(usable), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()

    def squares():
        return np.stack([((parts[:, p, None] - books[p][None]) ** 2).sum(-1) for p in range(8)], 1)

    for _ in range(6):
        nearest = squares().argmin(2)
        for p in range(8):
            for entry in range(books.shape[1]):
                own = parts[nearest[:, p] == entry, p]
                if len(own):
                    books[p, entry] = own.sum(0) // len(own)
    nearest, errors = squares().argmin(2), squares().min(2).sum(1)
    of_label: dict = {}
    for (_, label, _), error in zip(usable, errors, strict=True):
        of_label[label] = of_label.get(label, 0) + int(error)
    codes = {i: ("".join(f"{c:02x}" for c in nearest[at]), int(errors[at]), of_label[label]) for at, (i, label, _) in enumerate(usable)}
    return codes, books


@pytest.mark.parametrize("count", [1, 3, 700])
def test_codes_equal_plain_k_means(spark, monkeypatch, count):
    monkeypatch.setattr(vector_codes, "ROWS", 64)
    random = np.random.default_rng(count)
    # Coarse components give many ties, and a third of the vectors are the same.
    vectors = np.round(random.normal(size=(count, 24)) * 4) / 64
    vectors[::3] = vectors[0]
    rows = [(i * 7 % 1009, v.tolist(), [None, "a", "b"][i % 3 if i % 5 else 0], "clash", 1) for i, v in enumerate(vectors)]
    odd = [(2000, None, "a", "", 1), (2001, [None] * 24, "a", "", 1), (-5, [float("nan")] * 24, None, "", 1), (-4, [float("inf")] * 24, None, "", 1)]
    found = vector_codes.coded_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    codes, books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == codes
    assert {r.codebooks_sha256 for r in found} == {vector_codes.codebook_digest(books)}


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_codes.coded_vectors(none).count() == 0
    # Repeated rows, no label column, lengths that differ and sizes beyond the limit.
    rows = [(1, [0.5] * 9), (1, [0.5] * 9), (2, []), (3, [1e300, -1e300])]
    found = vector_codes.coded_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(r.vec_id for r in found) == [1, 1, 2, 3]
    assert {r.error for r in found} == {0}
