"""Detect licence notices in texts, including reformatted or slightly modified ones.

The words of each text are streamed through a single suffix automaton built from all templates, which yields the
longest match at every word. Sufficiently long matches that appear in the same order in the text and a template are
chained into a span, and a span that covers enough of its template is reported as a finding.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecrate.llm.licence_templates import TEMPLATES, Template
from pricecrate.llm.shards import cache_per_worker, with_shard_results
from pricecrate.llm.suffix_automaton import SuffixAutomaton
from pricecrate.llm.words import ASCII_NON_ALPHANUMERIC, Words

_RESULT_SCHEMA = """
    n_words bigint,
    findings array<struct<template: int, label: string, first_word: bigint, n_words: bigint, coverage: double>>,
    score double
"""


def scan_licences(
    documents_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 40,
    text_col: str = "text",
) -> DataFrame:
    """Scan each text in full and add ``n_words``, ``findings``, their sorted distinct ``labels``, and a ``score``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Matches of at least
    ``min_match`` words are chained across gaps of up to ``max_gap`` words in the text. Each finding has a ``template``
    index, ``label``, ``first_word`` (zero-based), ``n_words`` and ``coverage``. Every occurrence of an exact phrase is
    reported; among overlapping notices, only the best match is. The score is the highest coverage of any template,
    from 0 to 1.

    A null or empty text has no words, no findings and a score of 0. Rows are scanned independently, without a shuffle,
    so duplicate rows get identical results and empty input produces empty output. A task's memory use is up to 30
    times the size of its longest text.
    """
    get_scanner = cache_per_worker(
        documents_df.sparkSession,
        _LicenceScanner,
        list(map(tuple, templates)),
        min_match,
        max_gap,
    )
    scanned_df = with_shard_results(
        documents_df,
        [text_col],
        _RESULT_SCHEMA,
        lambda texts: get_scanner().scan(texts),
    )
    return scanned_df.withColumn(
        "labels", F.sort_array(F.array_distinct("findings.label"))
    )


class _MatchSpan(NamedTuple):
    """A word range ``[start, end)`` of a text that matches ``covered`` template words, ending at ``template_end``."""

    start: int
    end: int
    template: int
    template_end: int
    covered: int


class _LicenceScanner:
    def __init__(self, templates: list[tuple], min_match: int, max_gap: int):
        self._templates = [Template(*template) for template in templates]
        self._max_gap = max_gap
        template_texts = pa.array(
            [template.wording for template in self._templates], pa.string()
        )
        words = Words(template_texts, ASCII_NON_ALPHANUMERIC, lower=True)
        self._vocabulary = words.vocabulary
        self._sizes = words.counts.tolist()
        self._automaton = SuffixAutomaton(
            [words.ids[start:end].tolist() for start, end in pairwise(words.offsets)]
        )
        self._needed = [
            size if template.min_percent >= 100 else min(size, min_match)
            for template, size in zip(self._templates, self._sizes, strict=True)
        ]
        self._shortest = min(filter(None, self._needed), default=1)
        self._long_matches = lru_cache(2**14)(self._long_matches)

    def scan(self, texts: pa.Array) -> tuple:
        words = Words(texts, ASCII_NON_ALPHANUMERIC, lower=True)
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        findings = [[] for _ in texts]
        scores = np.zeros(len(texts))
        for text_index, matches in self._matches(words, tokens).items():
            spans = list(self._chains(matches))
            scores[text_index] = max(map(self._coverage, spans))
            findings[text_index] = [
                self._finding(span) for span in sorted(self._accepted(spans))
            ]
        return words.counts, findings, scores

    def _matches(self, words: Words, tokens: np.ndarray) -> dict[int, list[_MatchSpan]]:
        """Return each text's maximal matches that meet the minimum length.

        Only runs of in-vocabulary words are scanned, since any other word would reset the automaton anyway.
        """
        is_known = tokens >= 0
        is_last = words.remaining == 1
        starts = np.flatnonzero(is_known & np.roll(~is_known | is_last, 1))
        ends = np.flatnonzero(is_known & (np.roll(~is_known, -1) | is_last)) + 1
        is_long_enough = ends - starts >= self._shortest

        longest_matches = {}
        for start, stop in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist(), strict=True
        ):
            statistics = self._automaton.matching_statistics(
                tokens[start:stop].tolist()
            )
            for end, (state, length) in enumerate(statistics, start + 1):
                if length >= self._shortest:
                    for template, template_end, size in self._long_matches(
                        state, length
                    ):
                        longest_matches[end - size, template, template_end - size] = (
                            size
                        )

        matches = defaultdict(list)
        for (start, template, template_start), size in sorted(longest_matches.items()):
            first_word = start - int(words.offsets[words.owners[start]])
            matches[words.owners[start]].append(
                _MatchSpan(
                    first_word, first_word + size, template, template_start + size, size
                )
            )
        return matches

    def _long_matches(self, state: int, length: int) -> list[tuple[int, int, int]]:
        candidates = self._automaton.matches(state, length, self._shortest)
        return [
            (template, template_end, size)
            for (template, template_end), size in candidates.items()
            if size >= self._needed[template]
        ]

    def _chains(self, matches: list[_MatchSpan]) -> Iterator[_MatchSpan]:
        """Yield the highest-coverage chain ending at each match. Exact-phrase matches are never chained."""
        active_chains = defaultdict(list)
        for match in matches:
            best = match
            if self._templates[match.template].min_percent < 100:
                chains = [
                    chain
                    for chain in active_chains[match.template]
                    if chain.end + self._max_gap >= match.start
                ]
                for chain in chains:
                    coverage_gain = min(
                        match.covered,
                        match.end - chain.end,
                        match.template_end - chain.template_end,
                    )
                    if (
                        coverage_gain > 0
                        and chain.covered + coverage_gain > best.covered
                    ):
                        best = match._replace(
                            start=chain.start, covered=chain.covered + coverage_gain
                        )
                active_chains[match.template] = [*chains, best]
            yield best

    def _accepted(self, spans: list[_MatchSpan]) -> Iterator[_MatchSpan]:
        """Yield the spans that meet their coverage threshold.

        Overlapping notices are resolved greedily, in descending order of covered minus missing words.
        """
        is_assigned = np.zeros(max(span.end for span in spans), bool)
        for span in sorted(
            spans,
            key=lambda span: (self._sizes[span.template] - 2 * span.covered, span),
        ):
            min_percent = self._templates[span.template].min_percent
            if min_percent >= 100:
                yield span
            elif (
                100 * self._coverage(span) >= min_percent
                and is_assigned[span.start : span.end].mean() < 0.5
            ):
                is_assigned[span.start : span.end] = True
                yield span

    def _coverage(self, span: _MatchSpan) -> float:
        return span.covered / self._sizes[span.template]

    def _finding(self, span: _MatchSpan) -> tuple:
        label = self._templates[span.template].label
        return (
            span.template,
            label,
            span.start,
            span.end - span.start,
            self._coverage(span),
        )
