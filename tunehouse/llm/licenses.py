"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case words without punctuation. A passage P matches a template T if
2 |P & T| / (|P| + |T|) is at least a threshold t, where P and T are multisets of bigrams. This requires P to have
between t / (2 - t) and (2 - t) / t times as many bigrams as T. That length filter prunes most templates for a document
and bounds the candidate passages for the rest. The scan requires no shuffle.
"""

from __future__ import annotations

import re
import tomllib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tunehouse.llm.columns import text_or_empty
from tunehouse.llm.workers import map_values

_WORD_PATTERN = re.compile(r"[^\W_]+")
_EPSILON = 1e-9

# Templates with at most this many bigrams must match exactly, since a single differing word could be the licence name.
_VERBATIM_BIGRAMS = 3

Bigram = tuple[str, str]


class _Passage(NamedTuple):
    """A template match spanning bigram positions `first` to `last`, inclusive. Passages sort by `evidence`."""

    evidence: float
    dice: float
    license: str
    first: int
    last: int


def load_default_templates() -> dict[str, list[str]]:
    """Load the bundled licence templates, keyed by SPDX id."""
    return tomllib.loads(
        resources.files(__package__)
        .joinpath("license_templates.toml")
        .read_text("utf-8")
    )


def with_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    least_dice: float = 0.8,
) -> DataFrame:
    """Add a `licenses` column listing the passages of `text` that match a template, highest score first.

    A passage is any contiguous sequence of words, up to the whole text. Each match has the template's `license`, the
    `dice` coefficient, and zero-based `start` and exclusive `end` offsets in code points. The score is the coefficient
    times the number of shared bigrams. When passages overlap, only the highest-scoring one is returned, with ties
    broken by licence name.

    All rows are preserved, including duplicates. Null or empty text has no matches. Templates of up to four words must
    match exactly, and single-word templates are ignored. Only `text` is read; an existing `licenses` column is replaced.
    """
    if not 0 < least_dice <= 1:
        raise ValueError("least_dice must be above 0 and at most 1")
    scanner = _LicenseScanner(
        load_default_templates() if templates is None else templates, least_dice
    )
    result_type = "array<struct<license: string, dice: double, start: int, end: int>>"
    return docs.withColumn(
        "licenses", map_values(scanner.scan, text_or_empty("text"), result_type)
    )


def normalized_words(text: str) -> list[str]:
    """Tokenise into lower-case words, dropping punctuation and comment markers and mapping "licence" to "license"."""
    return (
        " ".join(_WORD_PATTERN.findall(text))
        .lower()
        .replace("licenc", "licens")
        .split()
    )


class _LicenseScanner:
    """Matches text against licence templates using an inverted index of their bigrams."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], least_dice: float
    ) -> None:
        self.least_dice = least_dice - _EPSILON
        self.size_ratio = self.least_dice / (2 - self.least_dice)
        self.names = [name for name, texts in templates.items() for _ in texts]
        self.counts = [
            Counter(pairwise(normalized_words(text)))
            for texts in templates.values()
            for text in texts
        ]
        self.sizes = [counts.total() for counts in self.counts]
        self.users: dict[Bigram, list[int]] = {}
        for template_id, counts in enumerate(self.counts):
            for bigram in counts:
                self.users.setdefault(bigram, []).append(template_id)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        words = normalized_words(text)
        hits: dict[int, list[tuple[int, Bigram]]] = defaultdict(list)
        for position, bigram in enumerate(pairwise(words)):
            if bigram in self.users:
                for template_id in self.users[bigram]:
                    hits[template_id].append((position, bigram))
        candidates = [
            template_id
            for template_id in hits
            if len(hits[template_id]) >= self.size_ratio * self.sizes[template_id]
        ]
        passages = [
            passage
            for template_id in candidates
            for passage in self._passages(template_id, hits[template_id])
        ]
        if not passages:
            return []

        word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        covered, matches = np.zeros(len(words), bool), []
        for _, dice, name, first, last in sorted(
            passages, key=lambda p: (-p.evidence, p.license, p.first)
        ):
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                matches.append(
                    (name, dice, word_spans[first][0], word_spans[last + 1][1])
                )
        return matches

    def _passages(
        self, template_id: int, hits: list[tuple[int, Bigram]]
    ) -> Iterator[_Passage]:
        """Yield the best passage starting at each bigram shared with the template, if it meets the threshold."""
        counts = self.counts[template_id]
        size = self.sizes[template_id]
        positions = np.array([position for position, _ in hits])
        # Clip bigram counts to the template's: a hit counts only if the passage starts after that hit's cutoff index.
        cutoffs = np.full(len(hits), -1)
        occurrences = defaultdict(list)
        for index, (_, bigram) in enumerate(hits):
            if len(occurrences[bigram]) >= counts[bigram]:
                cutoffs[index] = occurrences[bigram][-counts[bigram]]
            occurrences[bigram].append(index)

        stops = np.searchsorted(positions, positions + size / self.size_ratio)
        for first in np.flatnonzero(
            stops - np.arange(len(hits)) >= self.size_ratio * size
        ):
            overlap = np.cumsum(cutoffs[first : stops[first]] < first)
            dice = (
                2
                * overlap
                / (positions[first : stops[first]] - positions[first] + 1 + size)
            )
            best = dice.argmax()
            if dice[best] >= (self.least_dice if size > _VERBATIM_BIGRAMS else 1):
                score = dice[best] * overlap[best]
                yield _Passage(
                    score,
                    dice[best],
                    self.names[template_id],
                    positions[first],
                    positions[first + best],
                )
