"""Spelling variants of the words of a corpus, by blocked Gram matrices of letter counts.

Two words one edit apart have nearly the same letters, so the squared distance of their
letter counts is at most two. Words are dealt into blocks of two adjacent lengths in which
they agree on the letter classes of all but one letter, and every pair one edit apart meets
in exactly one block. In a block, one matrix product gives the squared distances of all its
words at once; only pairs at most two apart are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglex.llm.tables import ascii_lower, saved

#: One occurrence in this many loses a letter, by the checksum of document and word.
SLIP = 97
#: Letters fall into this many classes. More classes make smaller blocks, but more of them.
CLASSES = 12
#: Blocks with more words than this are cut into parts, which are compared two by two.
PART_WORDS = 4096
#: Small blocks are multiplied together, up to about this many words at once.
PACK_WORDS = 512

_CLASS_VALUES = np.random.default_rng(23).integers(1, 1 << 63, CLASSES, dtype=np.uint64) | np.uint64(1)
_SHORTER = -1


def letter_runs(documents: DataFrame, least: int) -> DataFrame:
    """doc_id and word: every run of at least ``least`` letters (A-Z, a-z, U+00C0 to U+00FF),
    with A-Z lower-cased."""
    is_ascii = F.octet_length("text") == F.length("text")
    text = F.when(is_ascii, F.lower("text")).otherwise(ascii_lower(F.col("text")))
    runs = F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def with_slips(words: DataFrame) -> DataFrame:
    """The words after one in ``SLIP`` has lost a letter, as a repeatable stand-in for typing slips.

    The unsigned CRC-32 of ``<doc_id>:<word>`` decides which ones and which letter. A null
    doc_id counts as an empty text.
    """
    checksum = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
    at = (F.col("checksum") % F.length("word")).cast("int")
    cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return words.withColumn("checksum", checksum).select(F.when(F.col("checksum") % SLIP == 0, cut).otherwise(F.col("word")).alias("word"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, one after the other, and where each word starts."""
    texts = words.to_pylist()
    starts = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.int64), starts


def block_members(vocabulary: DataFrame) -> DataFrame:
    """The blocks of each word: block, word, n, gone.

    A block is named by a sum over its letter classes. A word is in the block of all its
    letters as one of the shorter words (gone is -1), and in those of all but one letter
    as one of the longer words (gone is that letter's class).
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            letters, starts = _letters(batch.column("word"))
            classes = letters % CLASSES
            whole = np.add.reduceat(_CLASS_VALUES[classes], starts[:-1])
            word_of = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            longer = np.unique(word_of * CLASSES + classes)
            at = np.concatenate([np.arange(batch.num_rows), longer // CLASSES])
            gone = np.concatenate([np.full(batch.num_rows, _SHORTER), longer % CLASSES])
            block = np.concatenate([whole, whole[longer // CLASSES] - _CLASS_VALUES[longer % CLASSES]])
            take = pa.array(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.view(np.int64)), batch.column("word").take(take), batch.column("n").take(take), pa.array(gone.astype(np.int32))],
                names=["block", "word", "n", "gone"],
            )

    return vocabulary.select("word", "n").mapInArrow(deal, "block long, word string, n long, gone int")


def blocks_of_words(members: DataFrame) -> DataFrame:
    """One row per block, or per two parts of a large one, with its words: words (word, n, gone, part)."""
    crowded = (
        members.groupBy("block")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > PART_WORDS)
        .select("block", F.ceil(F.col("size") / PART_WORDS).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("word"), parts).cast("int")
    dealt = members.join(crowded, "block", "left").withColumn("part", part)
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .groupBy("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(F.struct("word", "n", "gone", "part")).alias("words"))
        .where(F.size("words") > 1)
        .select((F.col("low") != F.col("high")).alias("across"), "words")
    )


def _close_pairs(counts: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of words of one block whose letter counts differ, by at most two when squared."""
    # An extra coordinate keeps words of different blocks at least four apart.
    points = np.column_stack([counts, 2 * (block - block[0])]).astype(np.float32)
    squares = (points**2).sum(axis=1)
    found = []
    for k in range(0, len(points), 1024):
        apart = points[k : k + 1024] @ (-2 * points.T)
        apart += squares
        apart += squares[k : k + 1024, None]
        near = np.flatnonzero(apart <= 2)
        i, j = np.divmod(near[apart.ravel()[near] > 0], len(points))
        found.append(np.stack([i + k, j])[:, i + k < j])
    i, j = np.concatenate(found, axis=1)
    return i, j


def _one_edit(letters: np.ndarray, lengths: np.ndarray, gone: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs are one edit apart, by letters of the classes that their block leaves out.

    ``letters`` has a row of code points for each word, with at least one 0 after the last.
    No word of j may be shorter than its partner in i.
    """
    one, other = letters[i], letters[j]
    pair, place = np.arange(len(i)), np.arange(letters.shape[1] - 1)
    first = (one != other).argmax(axis=1)
    fits = other[pair, first] % CLASSES == gone[j]
    replaced = (lengths[i] == lengths[j]) & ((one != other).sum(axis=1) == 1) & (one[pair, first] % CLASSES == gone[i])
    rest = np.where(place >= first[:, None], other[:, 1:], other[:, :-1])
    inserted = (lengths[i] + 1 == lengths[j]) & (rest == one[:, :-1]).all(axis=1)
    return fits & (replaced | inserted)


def near_words(blocks: DataFrame) -> DataFrame:
    """Every ordered pair of words one edit apart: word, near, near_n."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, across = batch.column("words"), batch.column("across").to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            words, n, gone, part = lists.flatten().flatten()
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + PACK_WORDS, "right")) - 1)
                a, b = ends[first], ends[last]
                block = np.repeat(np.arange(first, last), np.diff(ends[first : last + 1]))
                flat, starts = _letters(words.slice(a, b - a))
                lengths = np.diff(starts)
                row = np.repeat(np.arange(b - a), lengths)
                counts = np.zeros((b - a, 90), dtype=np.float32)  # a-z, then U+00C0 to U+00FF
                np.add.at(counts, (row, flat - np.where(flat < 128, 97, 166)), 1)
                i, j = _close_pairs(counts, block)
                parts = part.slice(a, b - a).to_numpy()
                wanted = ~across[block[i]] | (parts[i] != parts[j])
                i, j = i[wanted], j[wanted]
                i, j = np.where(lengths[i] <= lengths[j], i, j), np.where(lengths[i] <= lengths[j], j, i)
                letters = np.zeros((b - a, lengths.max() + 1), dtype=np.int16)
                letters[row, np.arange(len(flat)) - starts[row]] = flat
                near = [
                    _one_edit(letters, lengths, gone.slice(a, b - a).to_numpy(), i[k : k + 65536], j[k : k + 65536])
                    for k in range(0, len(i), 65536)
                ]
                near = np.concatenate(near) if near else np.zeros(0, dtype=bool)
                i, j = i[near] + a, j[near] + a
                word, other = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
                yield pa.RecordBatch.from_arrays([words.take(word), words.take(other), n.take(other)], names=["word", "near", "near_n"])
                first = last

    return blocks.mapInArrow(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the forms of each word lead to: word, root. ``forms`` has word and form (null: none).

    Each round a word jumps to the root of its root, so a chain of k words takes log2(k) rounds.
    """
    roots = saved(forms.select("word", F.coalesce("form", "word").alias("root")), "word-roots")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("top"))
        moved = saved(roots.join(above, "root").select("word", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of ``documents`` (doc_id, text; other columns are ignored) with their spelling variants.

    Words are runs of at least ``least_letters`` letters that occur ``least_count`` times
    overall, after some occurrences lost a letter (see ``with_slips``). Two words are near if
    one inserted, deleted or replaced letter turns one into the other. A word's form is its
    most frequent near word, the smaller one among equals, if that occurs at least ``ratio``
    times as often. Returns a row for each word: word, form (or null), root (where the forms
    lead to; the word itself if it has none), n, n_near and form_n (or null). Null and empty
    texts have no words; repeated rows count each time.
    """
    words = with_slips(letter_runs(documents, least_letters)).where(F.length("word") >= least_letters)
    vocabulary = saved(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "vocabulary")
    blocks = blocks_of_words(saved(block_members(vocabulary), "word-blocks"))
    best = near_words(blocks).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    follows = -F.col("best.n") >= ratio * F.col("n")
    found = saved(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(follows, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(follows, -F.col("best.n")).alias("form_n"),
        ),
        "near-words",
    )
    return found.join(last_forms(found), "word").select("word", "form", "root", "n", "n_near", "form_n")
