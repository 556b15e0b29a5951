"""Licence scans over a positional index of the rarest words of licence texts.

The index holds postings (word, notice, position) of all notices. For each notice, the rarest of its
words that a document holds are looked up; a word is rare if few notices have it. Where two of them
stand at the distance that they have in the notice, it is laid over the document there, and counts if
its mandatory phrases stand near their places. So a notice is found by other words where one is
missing or changed, and what is found in a document depends on no other document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from econpanel.llm.words import ALPHANUMERIC, LOWER, Words, chunks, cut, hashes, text_bytes

#: Phrases that tell of a licence wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The GNU licences: label, name and versions.
GNU = (
    ("gpl", "General Public License", ("2", "3")),
    ("lgpl", "Lesser General Public License", ("2.1", "3")),
    ("agpl", "Affero General Public License", ("3",)),
)
#: How they are named, and how their notice for source files puts it.
GNU_FORMS = (
    ("GNU {name} {number}", "version {}"),
    ("GNU {name} {number}", "v{}"),
    ("redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software"
     " Foundation; either {number} of the License, or (at your option) any later version", "version {}"),
)
#: Other licences: label, a text, and its mandatory phrases.
TEXTS = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    ("apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", ("apache license version 2 0",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
     " the following conditions are met: Redistributions of source code must retain the above copyright notice",
     ("redistribution and use in source and binary forms",)),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
     " granted, provided that the above copyright notice and this permission notice appear in all copies",
     ("for any purpose with or without fee is hereby granted",)),
    ("mit", "Released under the MIT License", ("mit license",)),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
     " documentation files (the Software), to deal in the Software without restriction",
     ("permission is hereby granted free of charge", "to any person obtaining a copy")),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2 0",)),
    ("mpl-2.0", "Mozilla Public License Version 2.0", ("mozilla public license version 2 0",)),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ("free and unencumbered software released into the public domain",)),
)
#: Creative Commons licences of version 4.0, by their short and long names.
CREATIVE = (
    ("cc-by-4.0", "Attribution"),
    ("cc-by-nc-4.0", "Attribution-NonCommercial"),
    ("cc-by-nd-4.0", "Attribution-NoDerivatives"),
    ("cc-by-sa-4.0", "Attribution-ShareAlike"),
    ("cc-by-nc-nd-4.0", "Attribution-NonCommercial-NoDerivatives"),
    ("cc-by-nc-sa-4.0", "Attribution-NonCommercial-ShareAlike"),
)
#: Words that tell nothing of a licence, by which no notice is looked up.
PLAIN = frozenset("a above all and any are as at be by for in into is it of or other that the this to use with without".split())
#: How many of a notice's words in a document are looked up, and how many of them must agree on its place.
RARE_WORDS, AGREEING = 6, 2
#: How many words a mandatory phrase may stand away from its place.
SLACK = 8
#: Word numbers between two texts: more than the longest notice and SLACK.
GAP = 1000
#: The score of a document with a phrase but no whole notice.
PHRASE_SCORE = 0.5


def _split(text: str) -> list[str]:
    return re.findall("[0-9a-z]+", text.lower())


def _notices() -> tuple[tuple[str, str, tuple[str, ...]], ...]:
    """All notices as (label, text, mandatory phrases), also the one-line tags of source files."""
    found = list(TEXTS)
    for short, name, versions in GNU:
        for version in versions:
            for form, number in GNU_FORMS:
                phrases = (f"gnu {name}", number.format(version))
                found.append((f"{short}-{float(version)}", form.format(name=name, number=phrases[1]), phrases))
    for label, name in CREATIVE:
        found.append((label, f"Licensed under {label}", (label,)))
        found.append((label, f"Creative Commons {name} 4.0 International", (f"creative commons {name} 4 0",)))
    tags = {label: f"SPDX-License-Identifier: {label}" for label, _, _ in found}
    return (*found, *((label, tag, (tag,)) for label, tag in tags.items()))


NOTICES = _notices()
VOCABULARY = sorted({w for text in [*PHRASES, *(n[1] for n in NOTICES)] for w in _split(text)})
PLACE = {w: k for k, w in enumerate(VOCABULARY)}


def _ids(text: str) -> np.ndarray:
    return np.array([PLACE[w] for w in _split(text)])


def _postings() -> list[list[tuple[int, np.ndarray]]]:
    """For each notice its words, rarest first, each with its positions."""
    held_by = Counter(w for n in NOTICES for w in set(_split(n[1])))
    index = []
    for _, text, _ in NOTICES:
        words = np.array(_split(text))
        rarest = sorted(set(words.tolist()) - PLAIN, key=lambda w: (held_by[w], w))
        index.append([(PLACE[w], np.flatnonzero(words == w)) for w in rarest])
    return index


POSTINGS = _postings()


def licence_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of each text, and for each its place in VOCABULARY, or -1."""
    data, offsets = text_bytes(texts)
    words = cut(LOWER[data], offsets, ALPHANUMERIC)
    known = pa.array(VOCABULARY)
    vocabulary = cut(*text_bytes(known), ALPHANUMERIC)
    codes = hashes(vocabulary.data, vocabulary.starts, vocabulary.ends)
    order = np.argsort(codes)
    found = hashes(words.data, words.starts, words.ends)
    place = np.minimum(np.searchsorted(codes[order], found), len(codes) - 1)
    return words, np.where(codes[order][place] == found, order[place], -1)


def _fits(ids: np.ndarray, text: np.ndarray, starts: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """For each start and word of a phrase, whether the word stands there, in the start's text."""
    at = starts[:, None] + np.arange(len(phrase))
    inside = at < len(ids)
    at = np.minimum(at, len(ids) - 1)
    return inside & (ids[at] == phrase) & (text[at] == text[starts][:, None])


def find_notices(words: Words, ids: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """For each notice that stands in some text: its label, the texts that hold it, and the share of its
    words in place."""
    text = words.text_of
    known = np.flatnonzero(ids >= 0)
    known = known[np.argsort(ids[known], kind="stable")]
    bounds = np.searchsorted(ids[known], np.arange(len(VOCABULARY) + 1))

    def places(word: int) -> np.ndarray:
        return known[bounds[word] : bounds[word + 1]]

    def apart(at: np.ndarray) -> np.ndarray:
        """Word numbers with a gap between texts, so that no notice reaches from one into the next."""
        return at + text[at] * GAP

    @cache
    def phrase_places(phrase: str) -> np.ndarray:
        starts = places(_ids(phrase)[0])
        return apart(starts[_fits(ids, text, starts, _ids(phrase)).all(1)]) if len(starts) else starts

    for (label, notice, phrases), postings in zip(NOTICES, POSTINGS, strict=True):
        if not all(len(phrase_places(p)) for p in phrases):
            continue
        form = _ids(notice)
        looked_up = np.zeros(len(words.counts), np.int64)
        starts, owners = [], []
        for word, positions in postings:
            at = places(word)
            at = at[looked_up[text[at]] < RARE_WORDS]
            looked_up[np.unique(text[at])] += 1
            starts.append((apart(at)[:, None] - positions).ravel())
            owners.append(np.repeat(text[at], len(positions)))
        start, first, agreeing = np.unique(np.concatenate(starts), return_index=True, return_counts=True)
        owner = np.concatenate(owners)[first]
        good = agreeing >= AGREEING
        for phrase in phrases:
            wanted = _ids(phrase)
            offset = next(k for k in range(len(form)) if np.array_equal(form[k : k + len(wanted)], wanted))
            found = phrase_places(phrase)
            low, high = start + offset - SLACK, start + offset + SLACK
            good &= np.searchsorted(found, high, "right") > np.searchsorted(found, low)
        start, owner = start[good], owner[good]
        if len(start):
            at = (start - owner * GAP)[:, None] + np.arange(len(form))
            inside = (at >= 0) & (at < len(ids))
            at = np.clip(at, 0, len(ids) - 1)
            yield label, owner, (inside & (ids[at] == form) & (text[at] == owner[:, None])).mean(1)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns doc_id; n_words (letters and digits, ASCII capitals made small); n_base, how many places
    hold one of PHRASES, with first_word and last_word, where the first and the last of them start;
    base_labels, theirs; labels, with those of whole notices; and score, the largest share of a
    notice's words in place, PHRASE_SCORE for phrases alone and 0 for neither. Labels are distinct,
    sorted and joined by commas. Null and empty texts have no words and no labels. Repeated rows are
    judged alike; other columns are not used.
    """
    selected = docs.select("doc_id", "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words, ids = licence_words(part.column("text"))
                text, n = words.text_of, part.num_rows
                base = [set() for _ in range(n)]
                places = np.zeros(n, np.int64)
                first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                for phrase, label in PHRASES.items():
                    starts = np.flatnonzero(ids == _ids(phrase)[0])
                    if len(starts):
                        starts = starts[_fits(ids, text, starts, _ids(phrase)).all(1)]
                    owner = text[starts]
                    np.add.at(places, owner, 1)
                    np.minimum.at(first, owner, starts - words.first[owner])
                    np.maximum.at(last, owner, starts - words.first[owner])
                    for i in np.unique(owner):
                        base[i].add(label)
                labels = [set(x) for x in base]
                score = np.where(places > 0, PHRASE_SCORE, 0.0)
                for label, owner, share in find_notices(words, ids):
                    np.maximum.at(score, owner, share)
                    for i in np.unique(owner):
                        labels[i].add(label)
                none = places == 0
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_words": words.counts,
                        "n_base": places,
                        "first_word": pa.array(first, mask=none),
                        "last_word": pa.array(last, mask=none),
                        "base_labels": [",".join(sorted(x)) for x in base],
                        "labels": [",".join(sorted(x)) for x in labels],
                        "score": score,
                    }
                )

    return selected.mapInArrow(
        scan,
        StructType(
            [selected.schema["doc_id"]]
            + [StructField(c, LongType()) for c in ("n_words", "n_base", "first_word", "last_word")]
            + [StructField(c, StringType()) for c in ("base_labels", "labels")]
            + [StructField("score", DoubleType())]
        ),
    )
