"""Find licence notices with a positional index of their rarest words.

Every notice template is known by its two rarest words, those in the fewest
other templates, and their places in it.  A text is looked at closely only if
it holds both.  Each place of such a word tells where the notice would start;
starts on which both words agree are candidates.  There the key phrase must
stand word for word, and the share of the whole notice found in place is the score.

Words are runs of digits, letters A-Z in either case and everything outside ASCII.
Null texts count as empty.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A template: its label, the notice's words and the phrase that must be there."""

    label: str
    words: str
    phrase: str


#: Licences whose phrases are counted as places of their own.
BASE = (
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
)
_GPL = "under the terms of the gnu general public license as published by the free software foundation"
#: Further notices and openings of licence texts, which add labels only.
MORE = (
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", f"{_GPL} either version 3 of the license or at your option any later version",
           "gnu general public license as published by the free software foundation either version 3"),
    Notice("gpl-2", f"{_GPL} either version 2 of the license or at your option any later version",
           "gnu general public license as published by the free software foundation either version 2"),
    Notice("gpl-3", f"{_GPL} version 3 of the license",
           "gnu general public license as published by the free software foundation version 3"),
    Notice("gpl-2", f"{_GPL} version 2 of the license",
           "gnu general public license as published by the free software foundation version 2"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction",
           "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Notice("mpl-2", "mozilla public license version 2 0", "mozilla public license version 2"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
           "creative commons attribution sharealike"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification",
           "redistribution and use in source and binary forms"),
)


def rare_words(notices: tuple[Notice, ...]) -> dict[str, list[tuple[str, int]]]:
    """For each phrase the two words of its phrase with the highest inverse template frequency, and their places."""
    held = [set(n.words.split()) for n in notices]

    def rarity(word: str) -> float:
        return math.log(len(notices) / sum(word in h for h in held))

    index = {}
    for n in notices:
        phrase = n.phrase.split()
        unique = [(w, i) for i, w in enumerate(phrase) if phrase.count(w) == 1]
        index[n.phrase] = sorted(unique, key=lambda x: (-rarity(x[0]), -len(x[0]), x[1]))[:2]
    return index


def _starts(words: Column, rare: list[tuple[str, int]], phrase: list[str]) -> Column:
    """Starts of the phrase: where both rare words agree and all words stand."""
    def from_word(word: str, place: int) -> Column:
        at = F.transform(words, lambda w, i: F.when(w == word, i - place))
        return F.array_compact(at)

    (first, a), (second, b) = rare
    both = F.array_intersect(from_word(first, a), from_word(second, b))
    wanted = F.array(*[F.lit(w) for w in phrase])
    return F.filter(both, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(phrase)) == wanted))


def _likeness(words: Column, starts: Column, notice: Notice) -> Column:
    """The largest share of the notice's words found in place, over all starts."""
    whole = notice.words.split()
    lead = notice.words[:notice.words.index(notice.phrase)].count(" ")
    template = F.array(*[F.lit(w) for w in whole])

    def share(s: Column) -> Column:
        return F.size(F.filter(template, lambda w, i: F.get(words, s - lead + i).eqNullSafe(w))) / len(whole)
    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Each row as struct ``doc`` with the licence notices in its text.

    ``n_words``; ``places``, the starts of all base phrases (words from 0, sorted);
    ``base_labels`` and ``labels``, sorted arrays; ``score`` (0 to 1), how fully the
    best notice is there.
    """
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    line = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), line.alias("line"))

    notices = BASE + MORE
    index = rare_words(notices)
    none = F.array().cast("array<int>")
    found, scores = {}, []
    for n in notices:
        (a, _), (b, _) = rare = index[n.phrase]
        likely = F.col("line").contains(f" {a} ") & F.col("line").contains(f" {b} ")
        words = F.split(F.trim("line"), " ")
        found[n.phrase] = F.when(likely, _starts(words, rare, n.phrase.split())).otherwise(none)
    rows = rows.select("doc", "line", F.struct(*[c.alias(k) for k, c in found.items()]).alias("starts"))
    for n in notices:
        starts = F.col("starts")[n.phrase]
        scores.append(F.when(F.size(starts) > 0, _likeness(F.split(F.trim("line"), " "), starts, n)).otherwise(0.0))

    def labels(of: tuple[Notice, ...]) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.array(
            *[F.when(F.size(F.col("starts")[n.phrase]) > 0, F.lit(n.label)) for n in of]))))

    blanks = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    return rows.select(
        "doc", F.when(F.col("line") == "  ", 0).otherwise(blanks - 1).cast("long").alias("n_words"),
        F.array_sort(F.concat(*[F.col("starts")[n.phrase] for n in BASE])).alias("places"),
        labels(BASE).alias("base_labels"), labels(notices).alias("labels"), F.greatest(*scores).alias("score"))
