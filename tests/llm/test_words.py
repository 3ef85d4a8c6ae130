import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglex.llm import phrases, spelling
from loglex.llm.context_tree import END, gram_counts, gram_scores, score_texts, word_counts
from loglex.llm.phrases import collocations
from loglex.llm.queries import strongest_phrases, word_variants
from loglex.llm.spelling import last_forms, spelling_variants
from tests.llm.plain import SPACE_WORD, UPPER, lowered

# Made-up texts with nulls, repeated rows and repeated ids.
ODD_TEXTS = [
    (1, "Night light, night LIGHT; nights lights! Élan élan\tÉlan", "en"),
    (1, "Night light, night LIGHT; nights lights! Élan élan\tÉlan", "en"),
    (2, "night-light ... light night \n night light", None),
    (None, "x" * 5000 + " light nigth nigth nigth night", "en"),
    (3, None, "en"),
    (4, "", None),
    (5, " \t\n", "en"),
    (6, "été été lights, light lights night", ""),
]
SCHEMA = "doc_id long, text string, lang string"


def variants(rows, least_letters=5, least_count=3):
    """All rows of spelling_variants, by comparing words with all their one-letter edits."""
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(UPPER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            n[word if h % 97 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    n = {w: k for w, k in n.items() if len(w) >= least_letters and k >= least_count}
    alike = defaultdict(set)
    for w in n:
        for k in range(len(w)):
            alike[w[:k] + "*" + w[k + 1 :]].add(w)
            alike[w[:k] + w[k + 1 :]] |= {w, w[:k] + w[k + 1 :]} & n.keys()
    near = defaultdict(set)
    for key, words in alike.items():
        for w in words if "*" in key or key in words else ():
            near[w] |= words if "*" in key or w == key else {key}
    best = {w: min(near[w] - {w}, key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w] - {w}), n.get(form[w])) for w in n}


def test_variants_match_a_comparison_with_all_edits(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    got = [tuple(r) for r in word_variants(spark, f"{data_root}/sf0.001").collect()]
    assert len(got) == len(set(got)) and set(got) == variants(documents)


def test_variants_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 3)  # blocks of more than three words are cut up
    rows = [*ODD_TEXTS, (7, "lightx lighty lightz lighta lightb lightc lightd " * 4, "en")]
    got = [tuple(r) for r in spelling_variants(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", word string")).collect()]
    assert len(got) == len(set(got)) > 10 and set(got) == variants([r[:2] for r in rows])
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_forms_are_followed_to_the_last(spark):
    chain = [(f"w{k}", f"w{k + 1}") for k in range(20)] + [("w20", None), ("alone", None)]
    got = {r.word: r.root for r in last_forms(spark.createDataFrame(chain, "word string, form string")).collect()}
    assert got == {w: "alone" if w == "alone" else "w20" for w, _ in chain}


def tree_score(learned, text, depth):
    """log10 probability of the words of ``text``, from exact probabilities of a context tree
    of the texts ``learned``."""
    seen = defaultdict(list)

    def bits(words):
        data = b" " * depth + "".join(w + " " for w in words).encode()
        for k in range(depth, len(data)):
            for b in range(8):
                yield data[k - depth : k], (data[k] >> (8 - b), b), data[k] >> (7 - b) & 1

    for words in learned:
        for context, node, bit in bits(words):
            for d in range(depth + 1):
                seen[context[depth - d :], node].append(bit)
    longer = defaultdict(set)
    for context, node in seen:
        if context:
            longer[context[1:], node].add(context)

    def own(context, node):
        n, p = [0, 0], Fraction(1)
        for bit in seen[context, node]:
            p *= Fraction(2 * n[bit] + 1, 2 * sum(n) + 2)
            n[bit] += 1
        return p

    def whole(context, node):
        if len(context) == depth:
            return own(context, node)
        return (own(context, node) + math.prod(whole(c, node) for c in longer[context, node])) / 2

    score = 0.0
    for context, node, bit in bits(text):
        left, p = Fraction(1), Fraction(0)
        for d in range(depth + 1):
            at = context[depth - d :], node
            if at in seen and seen[at]:
                share = left * (1 if d == depth else own(*at) / 2 / whole(*at))
                p += share * Fraction(2 * seen[at].count(bit) + 1, 2 * len(seen[at]) + 2)
                left -= share
        score += math.log10(p / (1 - left) if left < 1 else Fraction(1, 2))
    return score


@pytest.mark.parametrize("depth", [0, 2])
def test_scores_match_exact_arithmetic(spark, depth):
    texts = [(1, "the cat the hat", False), (2, "The  bat sat", False), (3, "the rat é", True), (4, None, None), (2, "", True), (None, "cat", False)]
    words = [[*SPACE_WORD.findall(lowered(t)), END] for _, t, _ in texts]
    read = [ws for ws, (_, _, held) in zip(words, texts, strict=True) if held is False]
    learned = [w for ws in read for w in ws]
    n = Counter(learned)
    want = []
    for (i, _, held), ws in zip(texts, words, strict=True):
        base = sum(math.log10((n[w] + 1) / (len(learned) + len(n) + 1)) for w in ws)
        want.append((i, held is not False, len(ws), sum(w in n for w in ws), len(learned), base, tree_score(read, ws, depth)))
    rows = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, held_out boolean, score string")
    got = score_texts(rows, depth).collect()
    for one, other in zip(sorted(map(tuple, got), key=repr), sorted(want, key=repr), strict=True):
        assert one[:5] == other[:5]
        assert one[5:] == pytest.approx(other[5:], rel=1e-7)


def test_scores_depend_on_the_words_before(spark):
    texts = [(k, "ice cream van oil", False) for k in range(20)] + [(50, "ice cream", True), (51, "van cream", True), (52, "ice oil", True), (53, "van oil", True)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).collect()}
    assert got[50] + got[53] > got[51] + got[52] + 1


def test_scores_where_nothing_is_learned(spark):
    rows = spark.createDataFrame([(1, "ab", True)], "doc_id long, text string, held_out boolean")
    (got,) = score_texts(rows).collect()
    assert (got.n_tokens, got.n_known, got.train_tokens) == (2, 0, 0)
    assert got.score == pytest.approx(5 * 8 * math.log10(0.5))  # "ab ", and the end with a blank
    assert score_texts(rows.where("false")).count() == 0


def test_bits_stay_with_their_context(spark):
    grams = spark.createDataFrame([(0x616263, 2, 2), (0x616264, 1, 0), (0x626364, 1, 1)], "gram long, n long, learned long")
    plan = gram_scores(grams.hint("merge"), 2)._jdf.queryExecution().executedPlan().toString()
    dealt = set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))
    assert "context" in dealt and not dealt & {"gram", "node"}


def strongest(rows, least, most, longest=5):
    """All rows of collocations, by counting every phrase."""
    n, total, want = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            total["und" if lang is None else lang] += len(words)
            for k in range(1, longest + 1):
                n["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in n.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1):
            want.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(want)


def test_phrases_match_a_count_of_all(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, strongest_phrases(spark, f"{data_root}/sf0.01").collect())) == strongest(documents, 100, 2000)


def test_phrases_of_odd_rows(spark):
    rows = spark.createDataFrame([(*r, "x") for r in ODD_TEXTS * 2], SCHEMA + ", phrase string")
    want = strongest([r[1:] for r in ODD_TEXTS * 2], 2, 3)
    assert len(want) > 5 and sorted(map(tuple, collocations(rows, least=2, most=3).collect())) == want
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrases_that_the_sample_misses_are_found(spark):
    rows = [("a b c d e f " * 3 + "a b", "en"), ("b c d, e f a", "en")]
    table = spark.createDataFrame(rows, "text string, lang string")
    none = np.zeros(phrases.FILTER_BITS // 64, dtype=np.uint64)
    words = phrases.count_keys(table, none, range(1, 6))
    assert words.count() == 6  # without proposals only single words are counted
    found = phrases.count_phrases(table, none, phrases.with_phrases(none, words), 5).where(F.col("size") == 5)
    assert {r.phrase: r.n for r in found.collect()} == {"a b c d e": 3, "b c d e f": 3, "c d e f a": 3, "d e f a b": 3, "e f a b c": 2, "f a b c d": 2}


def test_a_task_adds_up_the_counts_of_its_blocks():
    columns = {"lang": ["en", "en", "de"], "size": pa.array([1, 2, 1], pa.int32()), "phrase": ["a", "a b", "a"], "n": [1, 2, 3]}
    block = pa.RecordBatch.from_pydict(columns)
    rows = [r for batch in phrases.added_up(iter([block] * 4)) for r in batch.to_pylist()]
    assert sorted(tuple(r.values()) for r in rows) == [("de", 1, "a", 12), ("en", 1, "a", 4), ("en", 2, "a b", 8)]


def test_more_phrases_than_a_task_holds_leave_it(monkeypatch):
    monkeypatch.setattr(phrases, "HELD_PHRASES", 4)
    blocks = [pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "size": [1] * 3, "phrase": [f"{k}", f"{k + 1}", "x"], "n": [1] * 3}) for k in range(5)]
    sums = {}
    for row in (r for batch in phrases.added_up(iter(blocks)) for r in batch.to_pylist()):
        sums[row["phrase"]] = sums.get(row["phrase"], 0) + row["n"]
    assert sums == {"0": 1, "1": 2, "2": 2, "3": 2, "4": 2, "5": 1, "x": 5}


def test_counts_leave_a_task_in_small_batches(monkeypatch):
    monkeypatch.setattr(phrases, "BATCH_ROWS", 4)
    parts = list(phrases.in_small_batches(iter([pa.RecordBatch.from_pydict({"n": list(range(k))}) for k in (10, 0, 4)])))
    assert [x.num_rows for x in parts] == [4, 4, 2, 4]
    assert [n for x in parts for n in x.column("n").to_pylist()] == [*range(10), *range(4)]


def test_many_small_partitions_are_counted_in_few_tasks(spark):
    table = spark.createDataFrame([("a b", "en", False)] * 80, "text string, lang string, held_out boolean").repartition(40)
    none = np.zeros(phrases.FILTER_BITS // 64, dtype=np.uint64)
    for counted in (phrases.count_phrases(table, none, none, 2), word_counts(table), gram_counts(table, 2)):
        assert f"Coalesce {2 * spark.sparkContext.defaultParallelism}" in counted._jdf.queryExecution().executedPlan().toString()
