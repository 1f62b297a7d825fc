"""Vector codes against plain training on integers."""

import numpy as np

from cinefold.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, x int"


def trained(rows, rounds=4):
    """{vec_id: (code, error)} and the codebooks, by comparing every part with every entry in each round."""
    rows = sorted((i, v) for i, v, *_ in rows if v is not None and all(c is not None and np.isfinite(c) for c in v))
    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 1024).astype(np.int64).reshape(len(rows), 4, -1)
    books = x[:256].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squares = np.stack([((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(4)], 1)
        code = squares.argmin(2)
        for p in range(4):
            for entry in np.unique(code[:, p]) if step < rounds else []:
                members = x[code[:, p] == entry, p]
                books[p, entry] = members.sum(0) // len(members)
    return {i: (bytes(c.tolist()).hex(), int(e)) for (i, _), c, e in zip(rows, code, squares.min(2).sum(1))}, books


def made_up(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 16))
    rows = [(int(i), (centres[i % 40] + rng.normal(size=16) / 5).round(2).tolist(), int(i % 3) if i % 5 else None, "", 0) for i in rng.permutation(n)]
    odd = [(n, None, 1, "", 0), (n + 1, [0.5] * 15 + [None], 1, "", 0), (n + 2, [float("nan")] * 16, 1, "", 0), (n + 3, [float("-inf")] * 16, 1, "", 0)]
    return rows + odd + [(n + 10 + i, rows[0][1], None, "", 0) for i in range(50)]


def test_codes_equal_plain_training(spark, tmp_path):
    for n in (3000, 100):
        rows = made_up(n)
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{n}/embeddings.parquet")
        wanted, books = trained(rows)
        found = vector_codes.vector_codes(spark, f"{tmp_path}/{n}").collect()
        assert {r.vec_id: (r.code, r.error) for r in found} == wanted
        assert {r.codebooks_sha256 for r in found} == {vector_codes.books_digest(books)}
        labels = {i: label for i, _, label, *_ in rows}
        for r in found:
            assert r.label_error == sum(error for i, (_, error) in wanted.items() if labels[i] == labels[r.vec_id])


def test_bounds_settle_most_parts():
    rng = np.random.default_rng(2)
    book = rng.integers(-900, 900, (256, 16)).astype(float)
    x = book[rng.integers(0, 256, 2000)] + rng.integers(-40, 40, (2000, 16))
    _, close, low, outer = vector_codes.nearest(x, book, 8)
    moved = book + rng.integers(-9, 9, book.shape)
    error, close, *_, depth = vector_codes.reassign(x, moved, np.sqrt(((moved - book) ** 2).sum(1)), close, low, outer)
    wanted = ((x[:, None] - moved) ** 2).sum(2)
    assert (close[:, 0] == wanted.argmin(1)).all() and (error == wanted.min(1)).all() and (depth == 1).mean() > 0.9


def test_no_vectors(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, "", 0)], SCHEMA))
    assert codes.count() == 0 and books.size == 0
