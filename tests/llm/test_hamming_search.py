"""Nearest binary codes against a comparison with every row."""

import random

from talentlake.llm.hamming_search import nearest_codes, nearest_vectors, sign_codes


def plain(rows, queries, k):
    out = set()
    for q, code in set(queries):
        near = sorted((sum(bin((a ^ b) & (2**64 - 1)).count("1") for a, b in zip(code, other)), i) for i, other in set(rows) if i != q)[:k]
        out |= {(q, rank + 1, i, d) for rank, (d, i) in enumerate(near)}
    return out


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) - 2**63 for _ in range(12)]
    rows = [(i, base[i % 12] ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))) for i in range(300)]
    rows += [(1000 + i, base[0]) for i in range(60)] + [(5000, -1), (5000, -1), (5001, 0)]
    rows = [(i, (code,)) for i, code in rows]
    table = spark.createDataFrame(rows, "vec_id long, code array<long>")
    queries = [r for r in rows if r[0] % 50 == 0]
    found = nearest_codes(table, table.where("vec_id % 50 = 0"), k=5)
    assert {tuple(r) for r in found.collect()} == plain(rows, queries, 5)


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1]), (1, [3])], "vec_id long, code array<long>")
    assert {tuple(r) for r in nearest_codes(table, table).collect()} == {(0, 1, 1, 1), (1, 1, 0, 1)}
    assert nearest_codes(table.limit(0), table.limit(0)).count() == 0


def test_codes_of_odd_vectors(spark):
    rows = [(1, [0.5, -1.0, 2.0], "a"), (2, None, "a"), (None, [1.0], "a"), (3, [], None), (4, [None, 1.0], "b"), (5, [-1.0] * 63 + [1.0], "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string")
    assert {(r.vec_id, tuple(r.code)) for r in sign_codes(table).collect()} == {(1, (5,)), (3, ()), (4, (2,)), (5, (-(2**63),))}


def test_long_vectors_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) if j >= 64 else 1.0 for j in range(130)]) for i in range(120)] + [(500, [1.0] * 64), (501, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    signs = [(i, tuple(int(j < len(x) and x[j] > 0) for j in range(130))) for i, x in rows]
    codes = sign_codes(table)
    found = {tuple(r) for r in nearest_codes(codes, codes.where("vec_id % 50 = 0"), k=4).collect()}
    assert found == plain(signs, [s for s in signs if s[0] % 50 == 0], 4)


def test_job_equals_all_pairs(spark, small_dir):
    rows = [(r.vec_id, tuple(r.code)) for r in sign_codes(spark.read.parquet(f"{small_dir}/embeddings.parquet")).collect()]
    found = {tuple(r) for r in nearest_vectors(spark, small_dir).collect()}
    assert found == plain(rows, [r for r in rows if r[0] % 100 == 0], 10)
