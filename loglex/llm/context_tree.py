"""Language-model scores of texts by context-tree weighting.

A text is read as its lower-cased words with a blank after each, byte by byte, and a byte bit by
bit. Each bit is predicted from the bytes before it, also those of earlier words; before the text
there are blanks. For every context length from 0 to ``depth`` there is a Krichevsky-Trofimov
estimate, and the weights of these follow from how well each length has explained the learned
text (a half each beforehand, at every node of the tree).

The tree is a table with one row per context and bit, built and weighted level by level
with joins and aggregates. A byte has one probability wherever the same ``depth`` bytes stand
before it: it is worked out once, and a text adds up those of its bytes. Only words and bytes in
context above a fixed share of all occurrences, of which there can only be so many, are sent to
the tasks that read the texts; the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglex.llm.hashing import pieces, word_hashes
from loglex.llm.tables import in_large_tasks, saved
from loglex.llm.word_arrays import LOWER, cut_words

#: Bytes of context; a context and its next byte fill a long.
DEPTH = 5
#: Words, or bytes in context, with at least this share of all occurrences are sent to every task.
COMMON = 1 / 4_000_000
#: Words are counted in blocks of about this many before they leave a task.
BLOCK_WORDS = 1 << 20
#: And bytes in context in blocks of about this many.
BLOCK_GRAMS = 1 << 22
SPACE = b"\t\n\v\f\r "
#: Stands for the end of a text among the words. No word can hold it.
END = "\n"


def word_counts(documents: DataFrame) -> DataFrame:
    """All distinct words of ``documents`` (text, held_out): word, n and learned.

    n counts all occurrences, learned those in rows not held out. Every text ends with the
    word ``END``.
    """

    def count(words: list[pa.Array], learned: list[np.ndarray]) -> pa.RecordBatch:
        found = pa.chunked_array(words).combine_chunks().dictionary_encode()
        ids, size = found.indices.to_numpy(), len(found.dictionary)
        n, known = np.bincount(ids, minlength=size), np.bincount(ids, np.concatenate(learned), size)
        columns = [found.dictionary.cast(pa.string()), pa.array(n), pa.array(known.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n", "learned"])

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, learned, held = [], [], 0
        for batch in batches:
            learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            words.append(pa.array([END] * batch.num_rows, pa.large_string()))
            learned.append(learn)
            row = 0
            for data, at in pieces(batch.column("text")):
                found = cut_words(data, at, SPACE)
                words.append(found.text)
                learned.append(np.repeat(learn[row : row + len(at) - 1], np.diff(found.first)))
                row, held = row + len(at) - 1, held + len(found.text)
                if held >= BLOCK_WORDS:
                    yield count(words, learned)
                    words, learned, held = [], [], 0
        if words:
            yield count(words, learned)

    counted = in_large_tasks(documents.select("text", "held_out")).mapInArrow(count_blocks, "word string, n long, learned long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start to its end, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _grams(data: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte that the model reads with the ``depth`` bytes before it, as one number; and how
    many there are per text. The texts start at ``at[:-1]`` in ``data``; the last ends at ``at[-1]``."""
    words = cut_words(data, at, SPACE)
    lengths, last = words.ends - words.starts, words.first[1:] + np.arange(len(at) - 1)
    sizes = np.insert(lengths, words.first[1:], len(END)) + 1
    n_words = np.diff(words.first) + 1
    ends = np.cumsum(sizes) + depth * np.repeat(np.arange(1, len(at)), n_words)
    read = np.full(ends[-1], ord(" "), dtype=np.uint8)
    read[ends[last] - 2] = ord(END)
    ends_of_words = np.delete(ends, last) - 1
    read[_spans(ends_of_words - lengths, ends_of_words)] = LOWER[data[_spans(words.starts, words.ends)]]
    grams = np.zeros(len(read) - depth, dtype=np.int64)
    for k in range(depth + 1):
        grams = (grams << 8) + read[k : k + len(grams)]
    borders = np.concatenate([[0], ends[last]])
    return grams[_spans(borders[:-1], borders[1:] - depth)], np.diff(borders) - depth


def gram_counts(documents: DataFrame, depth: int) -> DataFrame:
    """The bytes of all ``documents`` (text, held_out) in their contexts: gram, n (all occurrences)
    and learned (those in rows not held out)."""

    def count(marked: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(marked), return_counts=True)
        grams, first = np.unique(found >> 1, return_index=True)
        columns = [grams, np.add.reduceat(n, first), np.add.reduceat(n * (found & 1), first)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["gram", "n", "learned"])

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, held = [], 0
        for batch in batches:
            learn, row = ~batch.column("held_out").to_numpy(zero_copy_only=False), 0
            for data, at in pieces(batch.column("text")):
                grams, sizes = _grams(data, at, depth)
                marked.append((grams << 1) + np.repeat(learn[row : row + len(sizes)], sizes))
                row, held = row + len(sizes), held + len(grams)
                if held >= BLOCK_GRAMS:
                    yield count(marked)
                    marked, held = [], 0
        if marked:
            yield count(marked)

    counted = in_large_tasks(documents.select("text", "held_out")).mapInArrow(count_blocks, "gram long, n long, learned long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def log_gamma(x: Column) -> Column:
    """The natural logarithm of the gamma function for x > 0, by Stirling's series at x + 7."""
    z, below = x + 7, math.prod([x + k for k in range(1, 7)], start=x)
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + series - F.ln(below)


def context(place: Column) -> Column:
    """The bytes before the last one of a gram or node."""
    return F.shiftright(place, 8)


def step(gram: Column, k: Column) -> tuple[Column, Column]:
    """The node at which bit ``k`` (from 0) of a gram's last byte is read, and that bit.

    A node is the context, followed by a byte that holds a 1 and the bits before this one.
    """
    byte = gram.bitwiseAND(255)
    before = F.call_function("shiftright", byte, 8 - k) + F.call_function("shiftleft", F.lit(1), k)
    return gram - byte + before, F.call_function("shiftright", byte, 7 - k).bitwiseAND(1)


def bits(grams: DataFrame) -> DataFrame:
    """The eight bits of each gram's last byte: context, node and bit, besides the columns of ``grams``.

    Grams are dealt out by context first, so what is counted by context and node stays in
    place, and no row per bit is shuffled.
    """
    node, bit = step(F.col("gram"), F.col("k"))
    dealt = grams.withColumn("context", context(F.col("gram"))).repartition("context")
    each = dealt.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(7))))
    return each.withColumns({"node": node, "bit": bit}).drop("k")


def predictions(grams: DataFrame, depth: int) -> DataFrame:
    """For every node of full context in ``grams`` (gram, learned), the probability of a 1: node, p.

    Contexts without learned text take no part in the mix; the weights of the others are
    scaled to one.
    """
    ones = F.col("learned") * F.col("bit")
    level = bits(grams).groupBy("context", "node").agg(F.sum(F.col("learned") - ones).alias("zeros"), F.sum(ones).alias("ones"))
    levels = []
    for d in range(depth, -1, -1):
        zeros, ones = F.col("zeros"), F.col("ones")
        own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)
        level = level.withColumn("own", own)
        if d == depth:
            level = level.withColumns({"all": F.col("own"), "weight": F.lit(1.0)})
        else:
            most, least = F.greatest("own", "longer"), F.least("own", "longer")
            level = level.withColumn("all", most + F.log1p(F.exp(least - most)) - math.log(2))
            level = level.withColumn("weight", F.exp(F.col("own") - math.log(2) - F.col("all")))
        weight = F.when(zeros + ones > 0, F.col("weight")).otherwise(0.0)
        estimate = (ones + 0.5) / (zeros + ones + 1)
        level = saved(level.select("node", "zeros", "ones", "all", weight.alias("weight"), estimate.alias("estimate")), "context-level")
        levels.append(level)
        shorter = F.col("node").bitwiseAND((1 << 8 * d) - 1)
        level = level.groupBy(shorter.alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("all").alias("longer")
        )
    mixed = levels.pop().select("node", (F.col("weight") * F.col("estimate")).alias("p"), (1 - F.col("weight")).alias("left"))
    for d in range(1, depth + 1):
        shorter = mixed.withColumnRenamed("node", "shorter")
        share = F.col("left") * F.col("weight")
        mixed = (
            levels.pop()
            .withColumn("shorter", F.col("node").bitwiseAND((1 << 8 * d) - 1))
            .join(shorter, "shorter")
            .select("node", (F.col("p") + share * F.col("estimate")).alias("p"), (F.col("left") - share).alias("left"))
        )
    # Where nothing at all was learned, both bits are equally likely.
    return mixed.select("node", F.when(F.col("left") < 1, F.col("p") / (1 - F.col("left"))).otherwise(0.5).alias("p"))


def gram_scores(grams: DataFrame, depth: int) -> DataFrame:
    """The log10 probability of each gram's last byte after the bytes before it: gram, n, score.

    A context's nodes, of which there are 255 at most, come as one map, so that a gram finds
    its eight in one row.
    """
    nodes = predictions(grams, depth).withColumn("context", context(F.col("node"))).repartition("context")
    known = nodes.groupBy("context").agg(F.map_from_entries(F.collect_list(F.struct("node", "p"))).alias("ones"))

    def log_p(k: Column) -> Column:
        node, bit = step(F.col("gram"), k)
        one = F.element_at("ones", node)
        # Rounding can take a probability to 0 or below, which has no logarithm; such a bit adds nothing.
        return F.coalesce(F.log10(F.when(bit == 1, one).otherwise(1 - one)), F.lit(0.0))

    score = F.aggregate(F.sequence(F.lit(0), F.lit(7)), F.lit(0.0), lambda total, k: total + log_p(k))
    return grams.withColumn("context", context(F.col("gram"))).join(known, "context").select("gram", "n", score.alias("score"))


def common_values(values: DataFrame, names: list[str]) -> np.ndarray:
    """The rows of ``values`` (key, n and ``names``) with at least ``COMMON`` of all occurrences,
    in order of their keys: an array of keys, and one per name below it."""
    total = values.agg(F.sum("n")).first()[0] or 0
    rows = values.where(F.col("n") >= math.ceil(COMMON * total)).select("key", *names).toArrow().sort_by("key")
    order = [("key", np.int64), *((x, np.float64) for x in names)]
    return np.rec.fromarrays([rows[x].to_numpy() for x, _ in order], dtype=order)


def split_sums(keys: np.ndarray, row: np.ndarray, size: int, common: np.ndarray) -> list[pa.Array]:
    """The sums of the common values over the keys of each row, and a list of its other keys.

    ``row`` says which of ``size`` rows each key belongs to.
    """
    at = np.minimum(np.searchsorted(common.key, keys), max(0, len(common) - 1))
    hit = common.key[at] == keys if len(common) else np.zeros(len(keys), dtype=bool)
    sums = [np.bincount(row[hit], common[x][at[hit]], size) for x in common.dtype.names[1:]]
    keys, row = keys[~hit], row[~hit]
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=size))])
    return [*map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[np.argsort(row, kind="stable")]))]


def full_sums(rows: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with the values of the keys in their list ``rest`` added to the columns ``names``.

    ``values`` has a row for every key. The other columns of ``rows`` stay.
    """
    kept = [c for c in rows.columns if c != "rest"]
    first = F.coalesce("place", F.lit(0)) == 0
    each = rows.withColumn("row", F.monotonically_increasing_id()).select("*", F.posexplode_outer("rest").alias("place", "item"))
    # A row without other keys has a null item; it gets a key of its own, so that these rows spread.
    each = each.select("row", "item", F.coalesce("item", F.xxhash64("row")).alias("wanted"), *(F.when(first, F.col(c)).alias(c) for c in kept))
    of_keys = values.select(F.col("key").alias("wanted"), *(F.col(x).alias(f"{x}_of_key") for x in names))
    found = each.join(of_keys, "wanted", "left")
    of_key = {x: F.when(F.col("item").isNotNull(), F.col(f"{x}_of_key")) for x in names}
    added = [F.sum(F.coalesce(x, F.lit(0.0)) + F.coalesce(of_key[x], F.lit(0.0))).alias(x) for x in names]
    return found.groupBy("row").agg(*(F.max(c).alias(c) for c in kept if c not in names), *added).drop("row")


def _key(hashes: np.ndarray) -> np.ndarray:
    """Keys of words are negative, those of bytes in context are not."""
    return hashes.view(np.int64) | np.int64(-(1 << 63))


def word_keys(words: pa.Array) -> pa.Array:
    """A 63-bit hash of each word as its key; that of 0 for ``END``."""
    keys = []
    for data, at in pieces(words):
        hashes, first = word_hashes(data, at)
        found = np.zeros(len(at) - 1, dtype=np.uint64)
        found[np.diff(np.append(first[:-1], len(hashes))) > 0] = hashes
        keys.append(found)
    return pa.array(_key(np.concatenate(keys)) if keys else np.zeros(0, dtype=np.int64))


def word_values(words: DataFrame, tokens: int, distinct: int) -> DataFrame:
    """What each word adds to a text's sums: key, n, known, base and score (0: its bytes have that)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([word_keys(batch.column("word")), *batch.columns[1:]], names=["key", "n", "learned"])

    base = F.log10((F.col("learned") + 1) / F.lit(float(tokens + distinct + 1)))
    known = (F.col("learned") > 0).cast("double")
    keys = words.select("word", "n", "learned").mapInArrow(hashed, "key long, n long, learned long")
    return keys.select("key", "n", known.alias("known"), base.alias("base"), F.lit(0.0).alias("score"))


def score_texts(documents: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Score ``documents`` (doc_id, text, held_out; other columns are ignored) with two language models.

    Both learn from the rows that are not held out (a null counts as held out). Words lie
    between ASCII white space, A-Z lower-cased, and each text ends with one more token for
    its end. Returns a row for each input row: doc_id, held_out, n_tokens, n_known (tokens
    that were learned), train_tokens (all learned tokens), base_score (log10 probability by
    word frequencies plus one) and score (log10 probability by context-tree weighting).
    Null and empty texts hold only their end. If nothing was learned, every bit has
    probability 1/2.
    """
    if not 0 <= depth <= 6:
        raise ValueError(f"depth must be from 0 to 6, not {depth}")
    documents = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    words = saved(word_counts(documents), "word-counts")
    grams = saved(gram_counts(documents, depth), "gram-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    of_grams = gram_scores(grams, depth).select(F.col("gram").alias("key"), "n", F.lit(0.0).alias("known"), F.lit(0.0).alias("base"), "score")
    values = saved(word_values(words, tokens, distinct).union(of_grams), "scores")
    names = ["known", "base", "score"]
    common = common_values(values, names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, at in pieces(batch.column("text")):
                hashes, first = word_hashes(data, at)
                size = len(at) - 1
                keys = np.insert(hashes, first[1:], 0)
                n_tokens = np.diff(first) + 1
                grams, sizes = _grams(data, at, depth)
                keys, row = np.concatenate([_key(keys), grams]), np.repeat(np.tile(np.arange(size), 2), np.concatenate([n_tokens, sizes]))
                sums = split_sums(keys, row, size, common)
                ids, held_out = (batch.column(c).slice(done, size) for c in ("doc_id", "held_out"))
                yield pa.RecordBatch.from_arrays([ids, held_out, pa.array(n_tokens), *sums], names=["doc_id", "held_out", "n_tokens", *names, "rest"])
                done += size

    id_type = documents.schema["doc_id"].dataType.simpleString()
    sums = "known double, base double, score double, rest array<long>"
    added = documents.mapInArrow(add_up, f"doc_id {id_type}, held_out boolean, n_tokens long, {sums}")
    return full_sums(added, values, names).select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )
