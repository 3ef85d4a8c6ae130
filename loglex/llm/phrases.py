"""Phrases whose words stand together more often than chance, mined with a sample first.

A phrase can only be frequent if its parts are. So a sample proposes the phrases that look
frequent, and one pass over everything counts these, together with their negative border:
all phrases whose two shorter parts were proposed. Where a phrase of the border turns out to
be frequent, the sample has missed it. A second pass therefore expands from what is frequent
so far: it counts all phrases that this leads to, of any length, and counts the frequent ones
once more by their text. The result doesn't depend on the sample.

Tasks know the proposed and the frequent phrases as bitmaps of a fixed size. A clash of two
phrases in these only means that some are counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglex.llm.hashing import BASE, pieces, scrambled, word_hashes
from loglex.llm.tables import in_large_tasks, saved
from loglex.llm.word_arrays import cut_words

#: Size of the bitmap of proposed phrases: 8 MB.
FILTER_BITS = 1 << 26
#: The share of documents in the sample, and which part of its due occurrences proposes a phrase.
SAMPLE = 1 / 8
CAUTION = 1 / 4
#: Words are counted in blocks of about this many before they leave a task.
BLOCK_WORDS = 1 << 19
#: Where a task adds up the counts of its blocks, these can be smaller and take less memory.
SMALL_BLOCK_WORDS = 1 << 17
#: A task holds about this many counted phrases at most, and adds up the counts of its blocks.
HELD_PHRASES = 1 << 19
#: Counts leave a task in batches of this many rows, since Spark holds a whole batch outside its heap.
BATCH_ROWS = 1 << 15
UNLABELLED = "und"

SPACE = b"\t\n\v\f\r "
_BREAKS = np.arange(256, dtype=np.uint8)
_BREAKS[list(b".,;:!?\n\v\f\r")] = 10
#: Joins the words of a phrase.
BLANK = pa.scalar(" ", pa.large_string())
COUNTS = "lang string, size int, phrase string, n long"


class Block(NamedTuple):
    """Words of some texts in order, with their hashes, their piece of text and their language."""

    words: pa.LargeStringArray
    hashes: np.ndarray
    piece: np.ndarray
    lang: np.ndarray


def _blocks(batches: Iterator[pa.RecordBatch], langs: dict[str, int], size: int) -> Iterator[Block]:
    """The words of the texts, about ``size`` at a time. ``langs`` gets a number for each language met."""
    parts, held, pieces_before = [], 0, 0
    for batch in batches:
        numbers = np.array([langs.setdefault(x, len(langs)) for x in batch.column("lang").to_pylist()], dtype=np.int64)
        row = 0
        for data, at in pieces(batch.column("text")):
            data = _BREAKS[data]
            found = cut_words(data, at, SPACE)
            text = np.repeat(np.arange(row, row + len(at) - 1), np.diff(found.first))
            piece = np.cumsum(data == 10)[found.starts] + text + pieces_before
            parts.append(Block(found.text, word_hashes(data, at)[0], piece, numbers[text]))
            row, held = row + len(at) - 1, held + len(found.text)
            pieces_before = (piece[-1] if len(piece) else pieces_before) + 1
            if held >= size:
                yield _joined(parts)
                parts, held = [], 0
    if held:
        yield _joined(parts)


def _joined(parts: list[Block]) -> Block:
    words, *numbers = zip(*parts, strict=True)
    return Block(pa.chunked_array(words).combine_chunks(), *map(np.concatenate, numbers))


def _starts(langs: list[str]) -> np.ndarray:
    """A hash of each language, from which the hashes of its phrases start."""
    return np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "big") for x in langs], dtype=np.uint64)


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases that go on with the given words."""
    return scrambled(phrases * np.uint64(BASE) + words)


def has(bitmap: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    bit = phrases & np.uint64(FILTER_BITS - 1)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def with_phrases(bitmap: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """``bitmap`` with the bits of ``phrases`` (key) set besides."""
    at = F.shiftright(F.col("key").bitwiseAND(FILTER_BITS - 1), 6)
    mask = F.expr("shiftleft(1L, cast(key & 63 AS int))")
    masks = phrases.groupBy(at.alias("at")).agg(F.bit_or(mask).alias("mask")).toArrow()
    wider = bitmap.copy()
    wider[masks["at"].to_numpy()] |= masks["mask"].to_numpy().view(np.uint64)
    return wider


def _neighbours(part: np.ndarray, piece: np.ndarray, size: int) -> np.ndarray:
    """Where phrases of ``size`` words start whose two parts of one word less are in ``part``."""
    return np.flatnonzero(part[:-1] & part[1:] & (piece[: len(part) - 1] == piece[size - 1 :]))


def in_small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``BATCH_ROWS``."""
    for batch in batches:
        for first in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(first, BATCH_ROWS)


def labelled(documents: DataFrame) -> DataFrame:
    return documents.select("text", F.coalesce("lang", F.lit(UNLABELLED)).alias("lang"))


def count_keys(documents: DataFrame, proposed: np.ndarray, sizes: range) -> DataFrame:
    """How often the phrases of the given sizes occur whose two parts are in ``proposed``, by
    the hash of their language and words: key, n. Single words always count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, int] = {}
        for block in _blocks(batches, langs, BLOCK_WORDS):
            at, phrases = np.arange(len(block.hashes)), _starts(list(langs))[block.lang]
            for size in range(1, sizes.stop):
                phrases[at] = _longer(phrases[at], block.hashes[at + size - 1])
                if size in sizes:
                    keys, n = np.unique(phrases[at], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])
                likely = np.zeros(max(1, len(block.hashes) - size + 1), dtype=bool)
                likely[at] = has(proposed, phrases[at])
                at = _neighbours(likely, block.piece, size + 1)

    counted = labelled(documents).mapInArrow(lambda batches: in_small_batches(count(batches)), "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"))


def added_up(counted: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a task's blocks with one row per phrase, as long as it can hold them all.

    When more than half of ``HELD_PHRASES`` are different ones, they leave the task.
    """
    keys, held, rows = ["lang", "size", "phrase"], [], 0
    for batch in counted:
        held.append(batch)
        rows += batch.num_rows
        if rows > HELD_PHRASES:
            held = _sums(held, keys)
            rows = sum(x.num_rows for x in held)
            if rows > HELD_PHRASES // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from _sums(held, keys)


def _sums(counted: list[pa.RecordBatch], keys: list[str]) -> list[pa.RecordBatch]:
    sums = pa.Table.from_batches(counted).group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()


def count_phrases(documents: DataFrame, proposed: np.ndarray, frequent: np.ndarray, longest: int) -> DataFrame:
    """Count every phrase that can be frequent: lang, size, phrase (words joined by blanks), n.

    Both parts of such a phrase can be frequent, and it is in ``frequent`` itself, unless
    ``count_keys`` has not counted it because a part was not in ``proposed``. The row of size 0
    of each language has the number of all its words.
    """

    def batch(size: int, langs: pa.Array, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        columns = [langs, pa.array(np.full(len(n), size, dtype=np.int32)), phrases.cast(pa.string()), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        for block in _blocks(batches, numbers, SMALL_BLOCK_WORDS):
            langs = pa.array(list(numbers), pa.string())
            yield batch(0, langs, pa.array([""] * len(langs)), np.bincount(block.lang, minlength=len(langs)))
            at, phrases = np.arange(len(block.hashes)), _starts(list(numbers))[block.lang]
            counted = np.ones(len(at), dtype=bool)
            for size in range(1, longest + 1):
                phrases[at] = _longer(phrases[at], block.hashes[at + size - 1])
                possible = has(frequent, phrases[at]) | ~counted
                at, counted = at[possible], counted[possible]
                _, first, n = np.unique(phrases[at], return_index=True, return_counts=True)
                words = [block.words.take(pa.array(at[first] + k)) for k in range(size)]
                text = pc.binary_join_element_wise(*words, BLANK) if size > 1 else words[0]
                yield batch(size, langs.take(pa.array(block.lang[at[first]])), text, n)
                part, likely = np.zeros((2, max(1, len(block.hashes) - size + 1)), dtype=bool)
                part[at], likely[at] = True, counted & has(proposed, phrases[at])
                at = _neighbours(part, block.piece, size + 1)
                counted = likely[at] & likely[at + 1]

    counted = in_large_tasks(labelled(documents)).mapInArrow(lambda batches: in_small_batches(added_up(count(batches))), COUNTS)
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in a language:
    lang, size, phrase, n; and a row of size 0 per language with the number of its words."""
    sample, none = documents.sample(SAMPLE, seed=1), np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    proposed = none
    for size in range(1, longest):
        likely = count_keys(sample, proposed, range(size, size + 1)).where(F.col("n") >= least * SAMPLE * CAUTION)
        proposed = with_phrases(proposed, likely)
    frequent = with_phrases(none, count_keys(documents, proposed, range(1, longest + 1)).where(F.col("n") >= least))
    return count_phrases(documents, proposed, frequent, longest).where((F.col("n") >= least) | (F.col("size") == 0))


def cut_scores(phrases: DataFrame) -> DataFrame:
    """The weakest cut of each phrase of two or more words: lang, phrase, a, l, r, n, score.

    Cut in two, a phrase scores 1000 * a * n / (l * r), rounded down: a, l and r are the counts
    of the phrase and its parts, n that of all words. Of equal scores the first cut counts.
    """
    counts = phrases.where("size > 0").select("lang", "phrase", "n")
    left, right = (counts.select("lang", F.col("phrase").alias(f"{x}_part"), F.col("n").alias(x)) for x in "lr")
    words = phrases.where("size = 0").select("lang", "n")
    cuts = (
        phrases.where("size > 1")
        .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
        .withColumn("l_part", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("r_part", F.expr("substring(phrase, length(l_part) + 2)"))
    )
    wide = "decimal(19, 0)"
    score = F.expr(f"(cast(1000 * a AS {wide}) * cast(n AS {wide})) div (cast(l AS {wide}) * cast(r AS {wide}))")
    scored = cuts.join(left, ["lang", "l_part"]).join(right, ["lang", "r_part"]).join(words, "lang")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("weakest")
    return scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.n", "weakest.score")


def only_inside_longer(phrases: DataFrame) -> DataFrame:
    """The phrases that always stand in the same longer one: lang, phrase, a.

    It is enough to look one word further: if a phrase always stands in one with two more
    words, it also always stands in the one between.
    """
    parts = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))
    return phrases.where("size > 2").select("lang", F.explode(parts).alias("phrase"), F.col("n").alias("a")).distinct()


def best_per_language(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, with their rank from 1."""
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    # The best of each share first, so that no task has to rank all phrases of a language.
    ahead = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return ahead.withColumn("rank", rank).where(F.col("rank") <= most)


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, most: int = 2000) -> DataFrame:
    """The strongest phrases of each language in ``documents`` (text, lang; other columns are ignored).

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends, and the
    pieces into words at blanks and tabs. A phrase has 2 to ``longest`` words in a row and
    occurs at least ``least`` times in its language, overlaps included. Phrases that only ever
    occur inside the same longer one are left out. Returns the first ``most`` of each language
    by score (see ``cut_scores``), then count, then phrase: lang, rank, phrase, a, l, r, n,
    score. Rows without a language form one of their own, ``und``. Null and empty texts have
    no words; repeated rows count each time.
    """
    phrases = saved(frequent_phrases(documents, longest, least), "phrase-counts")
    scored = cut_scores(phrases).join(only_inside_longer(phrases), ["lang", "phrase", "a"], "left_anti")
    return best_per_language(scored, most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
