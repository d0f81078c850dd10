"""Codebooks and codes against a plain search over all entries."""

import numpy as np
import pytest

from callscope.llm import vector_codes


def plain_nearest(points, entries):
    gaps = ((points[:, None] - entries[None]) ** 2).sum(2)
    return gaps.argmin(1), gaps.min(1)


@pytest.mark.parametrize("count, spread", [(1, 9), (2, 3), (16, 3), (16, 500), (256, 40)])
def test_search_finds_the_nearest_entry_and_the_lower_of_two(count, spread):
    random = np.random.default_rng(count + spread)
    entries, points = random.integers(-spread, spread, (count, 4)), random.integers(-2 * spread, 2 * spread, (3000, 4))
    for found, expected in zip(vector_codes.Codebook(entries).nearest(points), plain_nearest(points, entries)):
        assert (found == expected).all()


def rows_of(vectors):
    return {k: v for k, v in vectors if v is not None and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v)}


def test_codes_equal_a_plain_version(spark):
    random = np.random.default_rng(3)
    vectors = [(int(k), random.choice([-0.5, 0.0, 0.25, 1.0], 6).tolist()) for k in random.permutation(300)]
    vectors += [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, []), (405, [1.0] * 5), (7, [0.1] * 6)]
    labels = [None, "a", "b"]
    table = spark.createDataFrame([(k, v, labels[k % 3], "x") for k, v in vectors], "vec_id long, embedding array<float>, label string, codes string")
    scaled = vector_codes.scaled_vectors(table, 64).repartition(3)
    books = vector_codes.learn_codebooks(scaled, parts=3, entries=5, rounds=4)

    usable = [(k, np.floor(64 * np.float32(v).astype(float)).astype(int)) for k, v in vectors if (k, v) in [*rows_of([(k, v)]).items()]]
    usable.sort(key=lambda r: (r[0], r[1].tolist()))
    points = np.array([v for _, v in usable]).reshape(-1, 3, 2)
    plain = points[:5].swapaxes(0, 1).copy()
    for _ in range(4):
        for part in range(3):
            nearest, _ = plain_nearest(points[:, part], plain[part])
            for e in set(nearest.tolist()):
                plain[part, e] = points[nearest == e, part].sum(0) // (nearest == e).sum()
    assert (books.entries == plain).all()

    coded = vector_codes.with_group_total(vector_codes.encode(scaled, books), "label", "error", "total").collect()
    found = sorted((r["vec_id"], books.decode(r["codes"]).tolist(), r["error"]) for r in coded)
    expected, of_label = [], {}
    for k, v in usable:
        near = np.concatenate([plain[p, plain_nearest(v.reshape(3, 2)[p : p + 1], plain[p])[0][0]] for p in range(3)])
        error = int(((v - near) ** 2).sum())
        expected.append((k, near.tolist(), error))
        of_label[labels[k % 3]] = of_label.get(labels[k % 3], 0) + error
    assert found == sorted(expected)
    assert {r["label"]: r["total"] for r in coded} == of_label


def test_totals_of_many_groups_need_no_copy_of_all_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "SENT_GROUPS", 1)
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 5)], "label string, error long")
    assert sorted(map(str, vector_codes.with_group_total(rows, "label", "error", "total").collect())) == sorted(
        map(str, spark.createDataFrame([(None, 1, 3), (None, 2, 3), ("a", 5, 5)], "label string, error long, total long").collect())
    )


def test_lengths_that_do_not_divide_evenly_and_few_or_no_rows(spark):
    table = vector_codes.scaled_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (None, [4.0, 5.0, 6.0])], "vec_id long, embedding array<double>"), 1)
    books = vector_codes.learn_codebooks(table, parts=2, entries=4, rounds=1)
    assert books.decode(b"\0\0").tolist() == [2, 3, 4]
    assert {(r["vec_id"], r["error"]) for r in vector_codes.encode(table, books).collect()} == {(1, 3), (None, 8 + 4)}
    nothing = table.limit(0)
    assert vector_codes.encode(nothing, vector_codes.learn_codebooks(nothing)).count() == 0
