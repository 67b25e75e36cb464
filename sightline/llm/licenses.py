"""Find licence notices by a positional index of their rare words.

Templates are names of licences and passages from their texts, each with a label and
a key phrase. A template is filed under the word of its key phrase that the fewest
documents hold. Each text is searched for those words only; where one stands, the
templates filed under it are laid over the text at that place. The whole key phrase
must be there, and most of the other words at their places, rare ones weighing most.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A word that may be anything.
ANY = "_"


@dataclass(frozen=True)
class Template:
    """A notice to look for, and the part of it that must be there; ``base`` ones are counted by place."""

    label: str
    words: str
    key: str
    base: bool = False


TEMPLATES = (
    Template("gpl", "gnu general public license", "gnu general public license", True),
    Template("apache", "apache license", "apache license", True),
    Template("cc-by", "cc by", "cc by", True),
    Template("mit", "mit license", "mit license", True),
    # Wordings that name a version, a variant or another licence.
    Template("gpl-2.0", "licensed _ _ gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "licensed _ _ gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("apache-2.0", "licensed _ _ apache license version 2 0", "apache license version 2 0"),
    Template("cc-by-nc", "licensed _ cc by nc", "cc by nc"),
    Template("cc-by-nd", "licensed _ cc by nd", "cc by nd"),
    Template("cc-by-sa", "licensed _ cc by sa", "cc by sa"),
    Template("bsd", "bsd license", "bsd license"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("epl", "eclipse public license", "eclipse public license"),
    # Passages of licence texts and of the notices that go into files.
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to deal in the software without restriction",
             "free of charge to any person obtaining a copy of this software"),
    Template("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
             "and accompanying documentation covered by this license", "any person or organization obtaining a copy of the software"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
             "granted provided that the above copyright notice and this permission notice appear in all copies",
             "distribute this software for any purpose with or without fee is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
             "the following conditions are met", "redistribution and use in source and binary forms"),
    Template("bsd-3-clause", "neither the name of _ _ _ nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission",
             "used to endorse or promote products derived from this software"),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be "
             "held liable for any damages arising from the use of this software",
             "in no event will the authors be held liable for any damages arising from the use of this software"),
    Template("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
             "http www apache org licenses license 2 0", "apache org licenses license 2 0"),
    Template("gpl-2.0-or-later", "you can redistribute it and or modify it under the terms of the gnu general public license as "
             "published by the free software foundation either version 2 of the license or at your option any later version",
             "gnu general public license as published by the free software foundation either version 2 of the license or"),
    Template("gpl-3.0-or-later", "you can redistribute it and or modify it under the terms of the gnu general public license as "
             "published by the free software foundation either version 3 of the license or at your option any later version",
             "gnu general public license as published by the free software foundation either version 3 of the license or"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was "
             "not distributed with this file you can obtain one at", "mozilla public license v 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
    Template("cc0", "to the extent possible under law _ has waived all copyright and related or neighboring rights to",
             "waived all copyright and related or neighboring rights"),
)
LEAST_COVERAGE = 0.6
# ASCII letters and digits and everything above ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words() -> Column:
    """The words of a text.

    lower() also changes letters above ASCII. That neither joins nor parts words,
    and it makes ASCII only of the Kelvin sign, a k, which no template word holds.
    """
    return F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), 0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


@dataclass(frozen=True)
class Posting:
    """A template filed under the rarest word of its key phrase, which stands at place ``rarest`` of its words."""

    template: Template
    words: list[str]
    shares: list[float]
    key: range
    rarest: int

    def hits(self, words: Column, rare: Column) -> Column:
        """Where the template lies in a text: its start and the weighted share of its words at their places."""
        starts = F.transform(F.filter(rare, lambda r: r.word == self.words[self.rarest]), lambda r: r["at"] - self.rarest)
        whole = F.filter(starts, lambda start: reduce(and_, (F.get(words, start + i) == self.words[i] for i in self.key)))
        expected, shares = (F.array(*map(F.lit, x)) for x in (self.words, self.shares))

        def coverage(start: Column) -> Column:
            found = F.transform(expected, lambda word, i: F.when(F.get(words, start + i) == word, F.get(shares, i)).otherwise(0.0))
            return F.aggregate(found, F.lit(0.0), lambda total, share: total + share)

        return F.transform(whole, lambda start: F.struct(
            F.lit(self.template.label).alias("label"), F.lit(self.template.base).alias("base"), start.cast("long").alias("start"),
            (F.lit(1.0) if len(self.key) == len(self.words) else coverage(start)).alias("coverage")))


def _posting(template: Template, weight: dict[str, float]) -> Posting:
    words, key = template.words.split(), template.key.split()
    first = next(i for i in range(len(words)) if words[i: i + len(key)] == key)
    places = range(first, first + len(key))
    total = sum(weight.get(w, 0.0) for w in words)
    return Posting(template, words, [weight.get(w, 0.0) / total for w in words], places, max(places, key=lambda i: weight[words[i]]))


def _weights(documents: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of each template word, over all documents."""
    vocabulary = sorted({w for t in templates for w in t.words.split() if w != ANY})
    held = documents.select(F.explode(F.concat(F.array(F.lit("")), F.array_intersect(F.array(*map(F.lit, vocabulary)), _words()))).alias("word"))
    # At most one row per template word reaches the driver; the empty word counts the documents.
    counts = {r.word: r.n for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return {w: math.log(1 + (counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence notices in every whole text.

    Returns doc_id, n_words, n_base (places of base phrases), first_word and
    last_word (least and greatest place, counted in words from 0; null without
    one), base_labels and labels (distinct, sorted, joined by commas, else empty)
    and score, the greatest weighted share of a template's words that stand at
    their places. A null text counts as empty; repeated rows are scanned one by
    one; other columns are ignored. No row is shuffled.
    """
    weight = _weights(documents, templates)
    postings = [_posting(t, weight) for t in templates]
    filed = sorted({p.words[p.rarest] for p in postings})

    def labels(hits: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(hits["label"])), ",")

    def report(words: Column, hits: Column) -> Column:
        return _let(F.filter(hits, lambda h: h.base), lambda base: F.struct(
            F.size(words).cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
            F.array_min(base["start"]).alias("first_word"), F.array_max(base["start"]).alias("last_word"),
            labels(base).alias("base_labels"), labels(hits).alias("labels"),
            F.least(F.lit(1.0), F.coalesce(F.array_max(hits["coverage"]), F.lit(0.0))).alias("score")))

    def scan(words: Column) -> Column:
        rare = F.filter(F.transform(words, lambda word, at: F.when(word.isin(filed), F.struct(word.alias("word"), at.alias("at")))),
                        lambda place: place.isNotNull())
        hits = _let(rare, lambda rare: F.filter(F.flatten(F.array(*(p.hits(words, rare) for p in postings))),
                                                lambda hit: hit.coverage >= LEAST_COVERAGE))
        return _let(hits, lambda hits: report(words, hits))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.inline(F.transform(F.array(_words()), scan)))
