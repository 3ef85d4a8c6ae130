import math
import random

from pyspark.sql import functions as F

from loglex.llm.mixing import mix_sources, source_targets, time_due, word_count
from loglex.llm.queries import source_mix
from tests.llm import plain


def targets(sizes, share=1.5, most=2.0):
    """The fill level by bisection; sizes by source, None last."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(most * sizes[s], level * weight[s]) for s in names) < share * sum(sizes.values()):
            low = level
        else:
            high = level
    return {s: min(most * sizes[s], high * weight[s]) for s in names}


def test_targets_match_a_search_for_the_fill_level(spark):
    rng = random.Random(1)
    for sizes in ({"a": 100, "b": 3000, "c": 7, None: 500}, {"a": 0, "b": 5}, {f"s{k}": rng.randint(0, 999) for k in range(30)}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        want = targets(sizes)
        assert got.keys() == want.keys() and all(math.isclose(got[s], want[s], abs_tol=1e-6, rel_tol=1e-9) for s in want)


def test_documents_are_mixed_to_their_targets(spark, data_root):
    rows = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    sizes = {i: len(plain.SPACE_WORD.findall(r.text or "")) for i, r in rows.items()}
    got = source_mix(spark, f"{data_root}/sf0.01").collect()
    assert sorted(r.doc_id for r in got) == sorted(rows)
    of_source = {}
    for r in got:
        of_source.setdefault(rows[r.doc_id].source, []).append(r)
    want = targets({s: sum(sizes[r.doc_id] for r in rs) for s, rs in of_source.items()})
    for source, rs in of_source.items():
        assert math.isclose(rs[0].target, want[source], rel_tol=1e-9)
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= max(r.size for r in rs)
    assert all(r.size == sizes[r.doc_id] and r.taken in (0, r.size, 2 * r.size) and len(r.positions) * r.size == r.taken for r in got)
    firsts = [r.positions[0] for r in got if r.positions]
    assert firsts == sorted(firsts) and all(0 <= p <= 1 for r in got for p in r.positions)
    assert got == source_mix(spark, f"{data_root}/sf0.01").collect()


def test_mixing_odd_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, None), (3, "", "x"), (4, "a", None), (None, "b c", "z"), (5, "\x0b", "y")]
    documents = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, source string, target string")
    mixed = mix_sources(documents.withColumn("size", word_count(F.col("text"))))
    got = mixed.collect()
    assert len(got) == len(rows) and all(r.taken == 0 for r in got if r.size == 0)
    assert mix_sources(documents.limit(0).withColumn("size", F.lit(1).cast("long"))).count() == 0


def test_time_due_inverts_the_integral_of_the_rate(spark):
    for start, end in ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5), (0.0, 2.0)):
        t = spark.range(11).select((F.col("id") / 10).alias("t"))
        due = start * F.col("t") + (end - start) * F.col("t") ** 2 / 2
        back = t.select("t", time_due(due, F.lit(start), F.lit(end)).alias("back")).collect()
        assert all(math.isclose(r.t, r.back, abs_tol=1e-9) for r in back)
