"""Recognising licences by their sentences.

Texts are cut into sentences, and each is normalised and looked up among known licence sentences.  The identifiers found in a text, in their order, are matched against ordered rules: each rule
names a licence and the identifiers that it needs in sequence.  A rule uses up its identifiers, so that a text
under several licences gets all of them, and a longer licence isn't taken for a shorter one that is part of it.
Headers of open licences reserve all rights too, so that this alone makes a text proprietary only if no licence is found.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegraft.llm.tables import stored

#: words by which a sentence speaks of licensing, known or not
HINT = r"(?i)licen[cs]e|copyright|permission|redistribut|warrant|as is|public domain|conditions|endorse|liable"

#: words of which a text has one, or all of a group, if a sentence in it speaks of licensing or is known
ANCHORS: tuple[tuple[str, ...], ...] = (
    ("licen",), ("copyright",), ("permission",), ("permitted",), ("redistribut",), ("warrant",), ("as is",), ("public domain",), ("conditions",), ("endorse",),
    ("liable",), ("software", "provided"), ("reserved",), ("under", "cc"), ("under", "commons"), ("under", "mit"), ("under", "apache"), ("under", "bsd"),
    ("under", "gpl"), ("under", "mpl"), ("under", "epl"), ("under", "isc"),
)


def _named(name: str) -> str:
    """Sentences that put a work under a licence: ``licensed under MIT``, ``License: MIT``, ``SPDX-License-Identifier: MIT`` and a heading ``MIT License``."""
    under = r"(?:licensed|released|distributed|available) under (?:the terms of )?(?:the |an? )?"
    return rf"(?:{under}|licen[cs]e(?: identifier)? ){name}(?![\p{{L}}\p{{N}}])|^(?:the )?{name} licen[cs]e(?: |$)"


#: identifier and pattern of known sentences, normalised: lower case, single spaces, no other marks than dots within numbers
SENTENCES: tuple[tuple[str, str], ...] = (
    ("apache2", _named(r"apache(?: software)?(?: licen[cs]e)?(?: version)? ?v?2(?:\.0)?") + r"|^apache licen[cs]e version 2"),
    ("apache2_copy", r"you may obtain a copy of the license at"),
    ("apache2_use", r"you may not use this file except in compliance with the license"),
    ("asis_law", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("mit", _named("mit")),
    ("mit_grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit_notice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", _named("isc")),
    ("isc_grant", r"permission to use copy modify and/?or distribute this software for any purpose with or without fee is hereby granted"),
    ("asis", r"(the|this) software is provided (by the copyright holders and contributors )?as is"),
    ("lgpl", r"gnu (lesser|library) general public license|" + _named(r"(?:gnu )?lgpl(?: ?v)? ?[23]?(?:\.\d)?")),
    ("agpl", r"gnu affero general public license|" + _named(r"(?:gnu )?agpl(?: ?v)? ?3?(?:\.0)?")),
    ("gpl3", _named(r"(?:gnu general public licen[cs]e|(?:gnu )?gpl)(?: version| ?v)? ?3(?:\.0)?") + r"|^gnu general public licen[cs]e version 3"),
    ("gpl2", _named(r"(?:gnu general public licen[cs]e|(?:gnu )?gpl)(?: version| ?v)? ?2(?:\.0)?") + r"|^gnu general public licen[cs]e version 2"),
    ("gpl_grant", r"you can redistribute it and/?or modify it under the terms of the gnu general public license"),
    ("cc0", _named(r"(?:cc0|cc zero|creative commons zero)(?: v?1\.0)?(?: universal)?") + r"|^(?:creative commons )?cc0 1\.0 universal"),
    ("cc_by_nc", _named(r"(?:cc|creative commons) (?:by|attribution) (?:nc|noncommercial)(?: \d\.\d)?")),
    ("cc_by_sa", _named(r"(?:cc|creative commons) (?:by|attribution) (?:sa|sharealike)(?: \d\.\d)?")),
    ("cc_by", _named(r"(?:cc|creative commons) (?:by|attribution)(?! (?:nc|nd|sa|non|no|share))(?: \d\.\d)?")),
    ("bsd_3", _named(r"(?:(?:3|three) clause bsd|(?:new|modified) bsd|bsd (?:3|three) clause)(?: style)?")),
    ("bsd_2", _named(r"(?:(?:2|two) clause bsd|simplified bsd|bsd (?:2|two) clause)(?: style)?")),
    ("bsd", _named(r"bsd(?: style)?")),
    ("bsd_grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd_endorse", r"neither the name of .* may be used to endorse or promote products"),
    ("mpl2", r"mozilla public license( version| v)? ?2(\.0)?|" + _named(r"mpl(?: ?v)? ?2(?:\.0)?")),
    ("epl", r"eclipse public license|" + _named(r"epl(?: ?v)? ?[12]?(?:\.0)?")),
    ("unlicense", r"this is free and unencumbered software released into the public domain|licen[cs]e(?: identifier)? unlicense"),
    ("reserved", r"all rights reserved"),
)

#: licences and the identifiers that they need in sequence; the first rule that matches goes first
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apache-2.0", ("apache2", "apache2_use", "apache2_copy", "asis_law")),
    ("Apache-2.0", ("apache2",)),
    ("MIT", ("mit_grant", "mit_notice", "asis")),
    ("MIT", ("mit",)),
    ("ISC", ("isc_grant", "asis")),
    ("ISC", ("isc",)),
    ("AGPL-3.0", ("agpl",)),
    ("LGPL", ("lgpl",)),
    ("GPL-3.0", ("gpl3",)),
    ("GPL-2.0", ("gpl2",)),
    ("GPL", ("gpl_grant",)),
    ("BSD-3-Clause", ("bsd_grant", "bsd_endorse", "asis")),
    ("BSD-2-Clause", ("bsd_grant", "asis")),
    ("BSD-3-Clause", ("bsd_3",)),
    ("BSD-2-Clause", ("bsd_2",)),
    ("BSD", ("bsd",)),
    ("CC0-1.0", ("cc0",)),
    ("CC-BY-NC", ("cc_by_nc",)),
    ("CC-BY-SA", ("cc_by_sa",)),
    ("CC-BY", ("cc_by",)),
    ("MPL-2.0", ("mpl2",)),
    ("EPL", ("epl",)),
    ("Unlicense", ("unlicense",)),
)

#: rules for texts that no other rule matches; their identifiers don't interrupt the sequences of others
LAST_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (("proprietary", ("reserved",)),)


def normalised(sentence: Column) -> Column:
    """Lower case; marks become spaces, but for dots in numbers; single spaces."""
    marks = F.regexp_replace(F.lower(sentence), r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}./ ]+", " ")
    return F.trim(F.regexp_replace(marks, r"\s+", " "))


def _matched(ids: Column, rules: Sequence[tuple[str, tuple[str, ...]]]) -> Column:
    """The licences of a text's identifiers."""
    spaced = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))  # each between two spaces of its own
    state = F.struct(spaced.alias("left"), F.array().cast("array<string>").alias("licenses"))
    needed = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(" " + "  ".join(seq) + " ").alias("seq")) for name, seq in rules])
    return F.aggregate(
        needed, state,
        lambda s, r: F.when(
            F.contains(s["left"], r["seq"]),
            F.struct(F.replace(s["left"], r["seq"], F.lit("|")).alias("left"), F.array_union(s["licenses"], F.array(r["name"])).alias("licenses")),
        ).otherwise(s),
        lambda s: s["licenses"],
    )


def scan_licenses(
    docs: DataFrame,
    sentences: Sequence[tuple[str, str]] = SENTENCES,
    rules: Sequence[tuple[str, tuple[str, ...]]] = RULES,
    last_rules: Sequence[tuple[str, tuple[str, ...]]] = LAST_RULES,
    anchors: Sequence[tuple[str, ...]] = ANCHORS,
) -> DataFrame:
    """``doc_id, n_sentences, sentence_ids, licenses`` of each row of ``docs`` (``doc_id, text``).

    ``n_sentences`` counts those that speak of licensing or are known; ``sentence_ids`` has the known ones in order, and ``licenses``
    the rules' names.  A text without any, or a null one, gets 0 and empty lists.  Rows that repeat each get their result.

    Only texts with the words of an ``anchors`` group are cut into sentences; other ``sentences`` may need other anchors.
    """
    lower = F.array(F.lower("text"))  # made once for all anchors
    telling_text = F.exists(lower, lambda t: reduce(or_, (reduce(and_, (F.contains(t, F.lit(word)) for word in words)) for words in anchors)))
    parts = F.split("text", r"\n\s*\n|(?<=[.!?;])\s+(?=\p{Lu})|(?<=[.;])\n")
    any_known = "|".join(f"(?:{pattern})" for _, pattern in sentences)
    telling = F.filter(parts, lambda s: F.rlike(s, F.lit(HINT)) | F.rlike(normalised(s), F.lit(any_known)))
    cut = stored(docs.select("doc_id", F.when(telling_text, telling).alias("parts")), "license-sentences")
    first = F.coalesce(*[F.when(F.col("s").rlike(pattern), F.lit(name)) for name, pattern in sentences])
    known = F.transform(F.coalesce("parts", F.array().cast("array<string>")), normalised)
    rows = cut.select("doc_id", known.alias("known")).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "license-rows")
    named = (
        rows.select("row", F.posexplode("known").alias("place", "s")).select("row", "place", first.alias("name")).filter("name is not null")
        .groupBy("row").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "name"))), lambda x: x["name"]).alias("ids"))
    )
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    last_ids = [name for _, needed in last_rules for name in needed]
    licenses = _matched(F.filter(ids, lambda x: ~x.isin(last_ids)), rules)
    return rows.join(named, "row", "left").select(
        "doc_id", F.size("known").cast("long").alias("n_sentences"), ids.alias("sentence_ids"),
        F.when(F.size(licenses) > 0, licenses).otherwise(_matched(ids, last_rules)).alias("licenses"),
    )
