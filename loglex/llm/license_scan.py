"""Licence statements in texts, found through positional postings of rare words.

Every template is a short licence statement with a key phrase that must stand in it.
The two words of the key phrase that the fewest documents contain are its index words.
Where both occur in a text, each occurrence implies a start of the template; starts on
which the two agree are places where the statement may stand. A place counts if the key
phrase stands there word by word. Its score is the share of template words in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglex.llm.tables import blanks, spaced_words

#: Phrases that name a licence outright, and the label each gives.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Template:
    """A licence statement in lower-case words, and the phrase in it that is mandatory."""

    label: str
    statement: str
    key_phrase: str

    @property
    def words(self) -> list[str]:
        return self.statement.split()

    @property
    def key_at(self) -> int:
        """The place of the key phrase in the statement, in words."""
        return f" {self.statement} ".split(f" {self.key_phrase} ")[0].count(" ")


TEMPLATES = (
    Template("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "in source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("lgpl-3", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("mit", "released under the mit license", "the mit license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)


def phrase_pieces(spaced: Column, phrase: str) -> Column:
    """The text between the places of a phrase; one piece more than there are places."""
    return F.split(spaced, f"(?<= ){phrase}(?= )")


def document_frequency(texts: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many rows of ``texts`` (spaced) each of ``words`` occurs."""
    held = F.array_intersect(F.split("spaced", " "), F.array(*map(F.lit, words)))
    counts = texts.select(F.explode(held).alias("word")).groupBy("word").count()
    return dict.fromkeys(words, 0) | {r["word"]: r["count"] for r in counts.collect()}


def template_score(template: Template, frequency: dict[str, int]) -> Column:
    """The best share of the template's words in place in ``spaced``; null if it is absent."""
    key = template.key_phrase.split()
    places = {w: template.key_at + i for i, w in reversed(list(enumerate(key)))}
    rare = sorted(places, key=lambda w: (frequency[w], places[w]))[:2]
    words = F.split("spaced", " ")  # the first element is empty, so word i stands at i + 1

    def starts(word: str) -> Column:
        return F.filter(F.transform(words, lambda w, i: F.when(w == word, i - 1 - places[word])), lambda x: x.isNotNull())

    def share(start: Column) -> Column:
        in_place = [F.when(F.get(words, start + 1 + i) == w, 1).otherwise(0) for i, w in enumerate(template.words)]
        return sum(in_place[1:], in_place[0]) / len(in_place)

    def has_key(start: Column) -> Column:
        at = start + template.key_at + 2
        return (at > 0) & (F.slice(words, F.greatest(at, F.lit(1)), len(key)) == F.array(*map(F.lit, key)))

    agreed = F.array_intersect(starts(rare[0]), starts(rare[-1]))
    present = F.contains("spaced", F.lit(f" {rare[0]} ")) & F.contains("spaced", F.lit(f" {rare[-1]} "))
    return F.when(present, F.array_max(F.transform(F.filter(agreed, has_key), share)))


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Find licence statements in every text of ``documents`` (doc_id, text).

    Returns one row per input row: doc_id, n_words, n_base (places of the phrases),
    first_word and last_word (smallest and largest start of such a place, counted in
    words from 0; null without one), base_labels and labels (those of the phrases, and
    with those of the templates; sorted arrays) and score (best share of a template
    in place; 1 where a phrase stands; else 0). Null and empty texts have no words.
    """
    texts = documents.select("doc_id", spaced_words(F.col("text")).alias("spaced"))
    frequency = document_frequency(texts, sorted({w for t in templates for w in t.key_phrase.split()}))
    labels = sorted({*phrases.values(), *(t.label for t in templates)})

    found = texts
    for k, phrase in enumerate(phrases):
        pieces = F.when(F.contains("spaced", F.lit(f" {phrase} ")), phrase_pieces(F.col("spaced"), phrase))
        found = found.withColumn(f"pieces{k}", pieces)
    found = found.withColumns({f"score{k}": template_score(t, frequency) for k, t in enumerate(templates)})
    n_words = (blanks(F.col("spaced")) - 1).cast("long")
    firsts, lasts, places, base, every = [], [], [], {x: F.lit(False) for x in labels}, {x: F.lit(False) for x in labels}
    for k, (phrase, label) in enumerate(phrases.items()):
        pieces = F.col(f"pieces{k}")
        firsts.append(blanks(F.element_at(pieces, 1)) - 1)
        lasts.append(n_words - blanks(F.element_at(pieces, -1)) + 1 - len(phrase.split()))
        places.append(F.when(pieces.isNull(), 0).otherwise(F.size(pieces) - 1))
        base[label] = every[label] = base[label] | pieces.isNotNull()
    for k, template in enumerate(templates):
        every[template.label] = every[template.label] | F.col(f"score{k}").isNotNull()

    def named(marks: dict[str, Column]) -> Column:
        return F.array_compact(F.array(*(F.when(is_there, F.lit(x)) for x, is_there in marks.items())))

    def over(of, columns):
        return (of(*columns) if len(columns) > 1 else columns[0]).cast("long")

    n_base = sum(places[1:], places[0]).cast("long")
    return found.select(
        "doc_id",
        n_words.alias("n_words"),
        n_base.alias("n_base"),
        over(F.least, firsts).alias("first_word"),
        over(F.greatest, lasts).alias("last_word"),
        named(base).alias("base_labels"),
        named(every).alias("labels"),
        F.when(n_base > 0, 1.0)
        .otherwise(F.coalesce(F.greatest(*(F.col(f"score{k}") for k in range(len(templates))), F.lit(0.0)), F.lit(0.0)))
        .alias("score"),
    )
