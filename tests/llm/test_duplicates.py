import random

import pytest
from pyspark.sql import functions as F

from loglex.llm import line_spread
from loglex.llm.exact_copies import directory, exact_copies
from loglex.llm.line_spread import drop_spread_lines
from loglex.llm.near_duplicates import connected, near_duplicates, rare_shingle_pairs, similar_pairs
from loglex.llm.queries import exact_copy_groups, near_duplicate_groups
from tests.llm import plain

DOCUMENT = "doc_id long, text string, kept string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_near_duplicates_match_a_comparison_of_all_pairs(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    want = plain.near_groups([(r.doc_id, r.text) for r in documents.collect()], 4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_near_duplicates_of_odd_rows(spark):
    rng = random.Random(3)
    base = sentence(rng, 200)
    edited = base.replace(base.split()[50], "changed")
    rows = [
        (5, base), (3, edited), (4, base.upper() + "\n"), (9, sentence(rng, 200)), (7, None), (8, ""), (6, " \t"),
        (10, "two words"), (11, "Two  words"), (12, "two"), (3, edited), (None, base), (None, "alone"), (9, base),
    ]
    got = near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], DOCUMENT)).collect()
    assert len(got) == len(rows)
    found = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got), key=repr)
    n = 196
    assert found == sorted(
        [(5, n, 3, False), (3, n, 3, True), (4, n, 3, False), (9, n, 9, True), (7, 0, 7, True), (8, 0, 8, True), (6, 0, 6, True),
         (10, 1, 10, True), (11, 1, 10, False), (12, 1, 12, True), (3, n, 3, True), (None, n, 3, False), (None, 1, None, True), (9, n, 3, False)],
        key=repr,
    )


def test_a_large_family_of_near_copies_is_one_group(spark):
    rng = random.Random(5)
    base = sentence(rng, 300).split()
    rows = [(0, " ".join(base))]
    for k in range(1, 120):
        words = list(base)
        for at in rng.sample(range(300), rng.randint(1, 6)):
            words[at] = f"edit{k}"
        rows.append((k, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: root for i, (_, root) in plain.near_groups(rows, 4).items()}


def test_rare_shingles_find_every_link_between_groups(spark):
    rng = random.Random(8)
    sets = []
    for k in range(150):  # all share 60 shingles; each third is an edited copy of the set before it
        own = {rng.randrange(1000, 10**9) for _ in range(rng.randint(10, 30))}
        sets.append(set(range(60)) | own if k % 3 else set(sorted(sets[k - 1])[rng.randint(0, 15):] if k else range(60)) | {k})
    groups = [rng.randrange(40) for _ in sets]
    asks = [g % 4 > 0 for g in groups]
    apart = spark.createDataFrame(list(zip(range(150), groups, asks, strict=True)), "class_id long, root long, asks boolean")
    table = spark.createDataFrame([(k, sorted(s)) for k, s in enumerate(sets)], "class_id long, shingles array<long>")
    want = {
        (a, b) for b in range(150) for a in range(b)
        if groups[a] != groups[b] and (asks[a] or asks[b]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    pairs = rare_shingle_pairs(apart, table, 80)
    assert {tuple(r) for r in similar_pairs(pairs, table, 80).collect()} == want and len(want) > 20


def test_duplicates_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert near_duplicates(none).count() == exact_copies(none).count() == drop_spread_lines(none).count() == 0


def test_connected_follows_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in connected(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("key_of", [F.xxhash64, lambda text: F.length(text) % 3])
def test_exact_copies_also_under_colliding_keys(spark, key_of):
    rows = [(4, "a  b"), (2, "a\tb"), (3, "a b "), (9, "b a"), (None, "a b"), (5, None), (6, ""), (7, " "), (2, "a b"), (None, "q"), (None, "q")]
    got = exact_copies(spark.createDataFrame([(*r, "x") for r in rows], DOCUMENT), key_of).collect()
    groups = plain.exact_groups(rows)
    by_sha = {plain.sha(text): g for text, g in groups.items()}
    assert len(got) == len(rows)
    assert all((r.keep_id, r.group_size) == by_sha[r.text_sha256] for r in got)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_exact_copies_of_the_documents(spark, data_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    by_sha = {plain.sha(text): g for text, g in plain.exact_groups(rows).items()}
    got = exact_copy_groups(spark, f"{data_root}/sf0.01").collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)
    assert all((r.keep_id, r.group_size, r.kept) == (*by_sha[r.text_sha256], r.doc_id == r.keep_id) for r in got)


def test_directory_splits_overfull_buckets_only(spark):
    # Slots of 2 bits: 9 keys begin with 00, 1 with 01, 1 with 10.
    keys = spark.createDataFrame([(k,) for k in range(9)] + [(1 << 62,), (-(1 << 63),)], "key long")
    got = {r.slot: (r.depth, r.bucket) for r in directory(keys, 3, 2).collect()}
    assert got == {0: (2, 0), 1: (2, 1), 2: (1, 2)}


def test_lines_of_many_sites_go_but_copies_stay_whole(spark):
    footer = "All rights are with the site"
    prose = [f"Story {k} tells of {k} things\nand then of {k} more things that only it knows" for k in range(12)]
    rows = [(k, f"{prose[k]}\n{footer}\r\nYes", f"site{k}", 1) for k in range(12)]
    rows += [(20 + k, "One text stands whole on every site", f"site{k}", 1) for k in range(12)]
    rows += [(40, None, None, 1), (41, "", "site1", 1), (42, f"A text of no site, longer than its footer\n{footer}", None, 1)]
    rows += [(50 + k, f"Two sites only have\nthis line of theirs {k}", f"site{k % 2}", 1) for k in range(12)]
    got = {r.doc_id: r for r in drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string, n_removed int")).collect()}
    assert len(got) == len(rows)
    assert all((got[k].text, got[k].n_removed) == (prose[k], 2) for k in range(12))
    assert all(got[k].text == t and got[k].n_removed == 0 for k, t, _, _ in rows if k >= 20 and k != 42)
    assert got[42].text == "A text of no site, longer than its footer" and got[20].n_spread == 1
    assert (got[40].n_lines, got[41].n_lines, got[0].n_lines) == (0, 1, 4)


def test_site_counts_near_the_threshold_are_exact(spark):
    rows = [(f"{n} sites have this line\nown {n} {k} text that is a good deal longer than it", f"s{k}", n * 100 + k) for n in range(5, 12) for k in range(n)]
    got = drop_spread_lines(spark.createDataFrame(rows, "text string, source string, doc_id long"), min_sites=8)
    assert {r.doc_id // 100 for r in got.where("n_removed > 0").collect()} == {8, 9, 10, 11}


def test_boilerplate_goes_from_short_texts_that_are_no_copies(spark):
    rng = random.Random(6)
    footer, page = sentence(rng, 20), "\n".join(sentence(rng, 20) for _ in range(10))
    rows = [(k, f"own{k} {sentence(rng, 5 + k)}\n{footer}", f"site{k}") for k in range(9)]
    rows += [(20 + k, f"{page}\nedit{k}", f"site{k}") for k in range(9)]
    got = {r.doc_id: r.text for r in drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: t.split("\n")[0] if i < 20 else t for i, t, _ in rows}


def test_lines_without_letters_or_digits_stay(spark):
    rows = [(k, f"int f{k}() {{\n  return {k} * {k};\n}}\nAll rights reserved", f"site{k}") for k in range(9)]
    got = {r.doc_id: r.text for r in drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: t.removesuffix("\nAll rights reserved") for i, t, _ in rows}


def test_a_large_family_of_pages_makes_few_pairs(spark, monkeypatch):
    rng = random.Random(9)
    page = [sentence(rng, 8) for _ in range(60)]
    rows = []
    for k in range(400):  # any two of them are just under 80 % alike
        lines = list(page)
        for at in rng.sample(range(60), 6):
            lines[at] = f"edit{k} {sentence(rng, 7)}"
        rows.append((k, "\n".join(lines), f"site{k % 20}"))
    compared = []

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return similar_pairs(pairs, sets, percent)

    monkeypatch.setattr(line_spread, "similar_pairs", counted)
    assert drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).count() == 400
    assert sum(compared) <= 400 * 2 * line_spread.HUBS


def test_a_near_copy_is_found_behind_many_longer_texts(spark):
    rng = random.Random(12)
    rare, common = ("\n".join(sentence(rng, n) for _ in range(k)) for n, k in ((40, 2), (30, 3)))
    # The rarest lines of two near copies also stand in twelve longer texts that are like neither.
    rows = [(k, f"{rare}\n{common}\nedit{k}", f"site{k}") for k in range(2)]
    rows += [(10 + k, f"{rare}\n{sentence(rng, 120)}", f"site{k}") for k in range(12)]
    rows += [(30 + k, f"{common}\n{sentence(rng, 120)}", f"site{k}") for k in range(20)]
    got = {r.doc_id: r.text for r in drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: t if i < 10 else t.split("\n")[-1] for i, t, _ in rows}


def test_only_texts_with_much_boilerplate_are_fetched_for_comparison(spark, monkeypatch):
    plans, recurring = [], line_spread.recurring

    def seen(texts):
        plans.append(texts._jdf.queryExecution().executedPlan().toString())
        return recurring(texts)

    monkeypatch.setattr(line_spread, "recurring", seen)
    rows = [(k, f"{'own words ' * 9}{k}\nAll rights reserved", f"site{k}") for k in range(9)]
    got = drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert got.where("n_removed = 1").count() == 9
    assert "LeftSemi" in plans[0]
