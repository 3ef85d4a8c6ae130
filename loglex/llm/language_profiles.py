"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds those of
its letters, each shifted by its place, by multiplication. Bundling (adding) the trigram
vectors of a text gives the text's vector, and bundling all training texts of a language
gives its prototype. A text gets the language whose prototype has the largest cosine.

Trigram vectors are nearly orthogonal. So the dot product of a text's vector with a
prototype is summed over the text's trigrams without building the vector, and its length
is taken as the square root of DIMENSIONS times the squared trigram counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

DIMENSIONS = 2048
UNDETERMINED = "und"
_PLACE = np.uint64(1 << 21)
_BLOCK = 512
#: Tasks keep this many trigrams at most and then begin anew, which changes no result.
KNOWN_TRIGRAMS = 1 << 16


@dataclass(frozen=True)
class Profiles:
    """Language names and, per language, a centred prototype of length one."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@lru_cache(1 << 14)
def letter_vector(letter: int) -> np.ndarray:
    """The vector of a letter (by code point; 0 stands for what separates words)."""
    return np.random.default_rng([23, letter]).choice(np.array([-1, 1], dtype=np.int8), DIMENSIONS)


def trigrams(text: str) -> np.ndarray:
    """The letter trigrams of a text as numbers; word borders count as one letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    is_letter = _letters()[codes]
    if not is_letter.any():
        return np.zeros(0, dtype=np.uint64)
    first = np.append(True, is_letter[:-1])  # of a run of other characters only the first stays
    codes = np.where(is_letter, codes, 0)[is_letter | first].astype(np.uint64)
    codes = np.concatenate([[np.uint64(0)], codes, [np.uint64(0)]]) if codes[0] else np.append(codes, np.uint64(0))
    return (codes[:-2] * _PLACE + codes[1:-1]) * _PLACE + codes[2:]


def trigram_vectors(grams: np.ndarray) -> np.ndarray:
    """The bound vector of each trigram, one row each."""
    parts = [grams // (_PLACE * _PLACE), grams // _PLACE % _PLACE, grams % _PLACE]
    bound = np.ones((len(grams), DIMENSIONS), dtype=np.int8)
    for shift, letters in enumerate(reversed(parts)):
        known, which = np.unique(letters, return_inverse=True)
        bound *= np.stack([np.roll(letter_vector(int(x)), shift) for x in known])[which]
    return bound


def _bundle(counts: dict[int, int]) -> np.ndarray:
    """The sum of the vectors of counted trigrams."""
    total = np.zeros(DIMENSIONS, dtype=np.int64)
    grams, times = np.array(list(counts), dtype=np.uint64), np.array(list(counts.values()), dtype=np.int64)
    for k in range(0, len(grams), _BLOCK):
        total += times[k : k + _BLOCK] @ trigram_vectors(grams[k : k + _BLOCK]).astype(np.int64)
    return total


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial bundles per language, one for each ``KNOWN_TRIGRAMS`` different trigrams."""
    counts: dict[str, dict[int, int]] = {}

    def bundled(lang: str) -> pa.RecordBatch:
        bundle = pa.array([_bundle(counts.pop(lang)).tolist()], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([lang]), bundle], names=["lang", "bundle"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            of_lang = counts.setdefault(lang, {})
            grams, times = np.unique(trigrams(text), return_counts=True)
            for gram, n in zip(grams.tolist(), times.tolist(), strict=True):
                of_lang[gram] = of_lang.get(gram, 0) + n
            if len(of_lang) > KNOWN_TRIGRAMS:
                yield bundled(lang)
    for lang in list(counts):
        yield bundled(lang)


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Learn a prototype for each lang of ``labelled`` (text, lang); nulls are skipped.

    Every task bundles its own texts, and Spark adds the bundles. The driver receives
    ``DIMENSIONS`` numbers for each language. Subtracting the mean of all prototypes
    takes out what the languages have in common.
    """
    texts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    bundles = texts.mapInArrow(_bundles, "lang string, bundle array<long>")
    added = bundles.select("lang", F.posexplode("bundle").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    table = added.toPandas()
    if table.empty:
        return Profiles((), np.zeros((0, DIMENSIONS)))
    wide = table.pivot(index="lang", columns="at", values="value").sort_index()
    vectors = wide.to_numpy(dtype=float)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    if len(vectors) > 1:
        vectors -= vectors.mean(axis=0)
    return Profiles(tuple(wide.index), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12))


def identify_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """Add lang_pred and score to every row of ``documents`` (text, any others).

    lang_pred is a learned language and score the cosine with its prototype, at least 0.
    A text that is null or has no letter gets ``und`` and 0, as does any text if no
    language was learned. Of equal cosines the first language by name wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    @pandas_udf("lang_pred string, score double")
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, dtype=np.uint64), np.zeros((0, len(shared.value.languages)))
        known, dots = none
        for texts in parts:
            found = []
            for text in texts:
                grams, times = np.unique(trigrams(text or ""), return_counts=True)
                if not len(grams) or not shared.value.languages:
                    found.append((UNDETERMINED, 0.0))
                    continue
                if len(known) > KNOWN_TRIGRAMS:
                    known, dots = none
                at = np.searchsorted(known, grams)
                new = grams[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] if len(known) else grams
                if len(new):
                    more = [trigram_vectors(new[k : k + _BLOCK]) @ shared.value.prototypes.T for k in range(0, len(new), _BLOCK)]
                    known, dots = np.concatenate([known, new]), np.concatenate([dots, *more])
                    order = np.argsort(known)
                    known, dots = known[order], dots[order]
                    at = np.searchsorted(known, grams)
                cosines = times @ dots[at] / np.sqrt(DIMENSIONS * np.square(times, dtype=float).sum())
                best = int(cosines.argmax())
                found.append((shared.value.languages[best], float(min(max(cosines[best], 0.0), 1.0))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    documents = documents.drop("lang_pred", "score")
    return documents.withColumn("_judged", judge("text")).select(*documents.columns, "_judged.lang_pred", "_judged.score")
