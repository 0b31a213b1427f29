"""Short license notices in documents, also misspelt ones.

A notice with at most k errors still holds one of any k + 1 parts of it unchanged. All parts of
all notices are searched at once; around each hit the whole notice is matched with bounded errors.
Texts are compared as lower-case words with single spaces, so signs and line breaks don't count.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

#: Notices that name a license beyond doubt: every place where their words stand is reported.
BASE = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
#: Other wordings and licenses.
FURTHER = [
    ("agpl", "gnu affero general public license"),
    ("apache-2", "licensed under the apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nd", "creative commons attribution noderivatives"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-sa", "cc by sa"),
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2", "mozilla public license version 2"),
    ("mpl-2", "mozilla public license v 2"),
]
LETTERS_PER_ERROR = 12

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_NOTICE = {"label": pa.string(), "base": pa.bool_(), "first_word": pa.int64(), "last_word": pa.int64(), "errors": pa.int32(), "score": pa.float64()}


@dataclass
class Notice:
    """A wording, with a space at each end so that it begins and ends with whole words."""

    label: str
    text: str
    base: bool

    def __post_init__(self):
        import regex

        self.text = f" {self.text} "
        self.errors = len(self.text) // LETTERS_PER_ERROR
        self.pattern = regex.compile(f"(?b)(?:{regex.escape(self.text, special_only=True, literal_spaces=True)}){{e<={self.errors}}}")
        self.numbers = _numbers(self.text)

    def parts(self):
        """``(offset, part)`` of as many parts as it takes for one to stay whole."""
        borders = np.linspace(0, len(self.text), self.errors + 2).astype(int)
        return [(int(a), self.text[a:b]) for a, b in zip(borders[:-1], borders[1:])]


class NoticeFinder:
    def __init__(self, base: list[tuple[str, str]], further: list[tuple[str, str]]):
        import ahocorasick

        self.notices = [Notice(*entry, i < len(base)) for i, entry in enumerate(base + further)]
        parts: dict[str, list] = {}
        for notice in self.notices:
            for offset, part in notice.parts():
                parts.setdefault(part, []).append((offset, len(part), notice))
        self.seeds = ahocorasick.Automaton()
        for part, uses in parts.items():
            self.seeds.add_word(part, uses)
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, Notice]]:
        """``(start, end, errors, notice)`` of every exact place and of the inexact ones beside them, by start.

        ``text`` is lower-case words with a space before, between and after them.
        """
        exact, seeds = {}, []
        for last, uses in self.seeds.iter(text):
            for offset, length, notice in uses:
                start = last + 1 - length - offset
                if start >= 0 and text.startswith(notice.text, start):
                    exact[start, notice.text] = (start, start + len(notice.text), 0, notice)
                elif notice.errors:
                    seeds.append((start, notice))
        found = sorted(exact.values(), key=lambda place: place[0])
        known: dict[str, list[int]] = {}
        for start, _, _, notice in found:
            known.setdefault(notice.text, []).append(start)
        reached: dict[str, int] = {}
        for start, notice in sorted(seeds, key=lambda seed: seed[0]):
            size, slack = len(notice.text), notice.errors
            places = known.get(notice.text, [])
            beside = bisect_left(places, start - slack)
            # Parts of a place that is already known are no news.
            if start < reached.get(notice.text, -size) or (beside < len(places) and places[beside] <= start + slack):
                continue
            match = notice.pattern.search(text, max(0, start - slack), start + size + slack)
            if match and _numbers(text[text.rfind(" ", 0, match.start() + 1):text.find(" ", match.end() - 1)]) == notice.numbers:
                found.append((match.start(), match.end(), sum(match.fuzzy_counts), notice))
                reached[notice.text] = match.end() - slack
        return sorted(found, key=lambda place: place[:2])


def _numbers(text: str) -> list[str]:
    return [word for word in text.split() if word.isdigit()]


def _clearest(found):
    """Of inexact matches that overlap others, only the one with the fewest errors; exact ones all stay."""
    kept = []
    for place in found:
        if kept and place[0] < kept[-1][1] - 1 and (place[2] or kept[-1][2]):
            if place[2] < kept[-1][2]:
                kept[-1] = place
            continue
        kept.append(place)
    return kept


def find_notices(documents: DataFrame, base: list[tuple[str, str]] = BASE, further: list[tuple[str, str]] = FURTHER) -> DataFrame:
    """``doc_id, n_words, notices`` of each row of ``doc_id, text``.

    ``base`` and ``further`` are ``(label, wording)`` pairs in lower-case words with single spaces.
    All places with exactly the words of a notice are listed, and places with up to one error in
    each ``LETTERS_PER_ERROR`` letters whose numbers, which tell versions apart, are right. Each has
    the places of its first and last word, counted from 0, and a score: the share of letters
    without an error. Of an inexact place that overlaps another one only the clearer is kept.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased.
    Null and empty texts have no words. Repeated rows and null ids stay as they are, and other
    columns are ignored.
    """
    ship_package(documents.sparkSession)

    def scan(batches):
        finder = NoticeFinder(base, further)
        for batch in batches:
            sizes, places = [], []
            for value in batch.column(1):
                words = value.as_buffer().to_pybytes().translate(_WORD_BYTES).split() if value.is_valid else []
                sizes.append(len(words))
                text = f" {b' '.join(words).decode()} "
                found = _clearest(finder.find(text))
                if not found:
                    places.append([])
                    continue
                spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
                ends = np.array([(start + (text[start] == " "), end - 1 - (text[end - 1] == " ")) for start, end, _, _ in found])
                first, last = (np.searchsorted(spaces, ends) - 1).T.tolist()
                places.append([(n.label, n.base and not errors, *words, errors, 1 - errors / len(n.text))
                               for (_, _, errors, n), words in zip(found, zip(first, last))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.struct(_NOTICE)))],
                                             names=["doc_id", "n_words", "notices"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    notice = "struct<label: string, base: boolean, first_word: long, last_word: long, errors: int, score: double>"
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, n_words long, notices array<{notice}>")
