"""Licence scan: matching statistics against licence texts, chained into template spans.

The licence texts and the phrases that name a licence form one suffix automaton. A document's
words stream through it; each word gets the length of the longest licence passage that ends
there. Passages of ``MIN_MATCH`` words or more that follow each other in the same text are
chained into spans. A licence is reported when its spans cover ``MIN_COVERED`` of its text, or
where one of its phrases stands.

Only stretches in which every two neighbouring words also stand side by side in a licence text
can hold a match of two words, so only those are streamed.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from incident_analytics.llm.license_templates import PHRASES, TEMPLATES
from incident_analytics.llm.suffix_automaton import SuffixAutomaton
from incident_analytics.llm.texts import annotate, plain_words, struct_array

MIN_MATCH = 6
MAX_GAP = 12
MIN_COVERED = 0.4
#: Share of a licence that a phrase naming it stands for, in ``score``.
PHRASE_SCORE = 0.6

RESULT = ("struct<n_words:bigint,phrases:array<struct<label:string,start:bigint>>,"
          "spans:array<struct<label:string,start:bigint,stop:bigint,covered:double>>,"
          "score:double>")


class LicenseMatcher:
    """Finds phrases and covered template spans in a list of words."""

    def __init__(self, templates: Mapping[str, str], phrases: Mapping[str, str]):
        texts = [(k, plain_words(v.encode())) for k, v in templates.items()]
        names = [(v, plain_words(k.encode())) for k, v in phrases.items()]
        self.vocabulary: dict[bytes, int] = {}
        ids = [[self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
               for _, words in texts + names]
        self.labels = [label for label, _ in texts + names]
        self.sizes = [len(x) for x in ids]
        self.templates = len(texts)
        self.automaton = SuffixAutomaton(ids)
        self.pairs = np.zeros((len(self.vocabulary) + 1,) * 2, dtype=bool)
        for words in ids:
            self.pairs[words[:-1], words[1:]] = True
        self.phrases = self._phrase_ends()

    def _phrase_ends(self) -> list[list[int]]:
        """For every state, the phrases that are suffixes of its longest string."""
        automaton = self.automaton
        out: list[list[int]] = [[] for _ in automaton.next]
        for state in sorted(range(1, len(out)), key=automaton.length.__getitem__):
            out[state] = out[automaton.link[state]] + [
                n for n, end in automaton.ends[state].items()
                if n >= self.templates and end == self.sizes[n]
                and automaton.length[automaton.link[state]] < end <= automaton.length[state]]
        return out

    def find(self, words: list[bytes]) -> tuple[list[dict], list[dict], float]:
        """Phrases and spans in word positions, and the score of the document."""
        ids = np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.int64, len(words))
        paired = self.pairs[ids[:-1], ids[1:]] if len(ids) else np.zeros(0, bool)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], paired, [0]])))
        phrases, matches = [], []
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
            run = ids[start:stop + 1].tolist()
            stats = list(self.automaton.statistics(run))
            for at, (state, length) in enumerate(stats):
                for n in self.phrases[state]:
                    if length >= self.sizes[n]:
                        phrases.append({"label": self.labels[n],
                                        "start": start + at + 1 - self.sizes[n]})
                ends_here = at + 1 == len(stats) or stats[at + 1][1] <= length
                if length >= MIN_MATCH and ends_here:
                    for n, end in self.automaton.ends[state].items():
                        if n < self.templates:
                            matches.append((n, start + at + 1 - length, end - length, length))
        spans = self._chains(matches)
        score = max([x["covered"] for x in spans] + [PHRASE_SCORE] * bool(phrases) + [0.0])
        return phrases, spans, score

    def _chains(self, matches: list[tuple[int, int, int, int]]) -> list[dict]:
        """Join matches that follow each other both in the document and in one template."""
        spans, last = [], {}
        for n, start, inside, length in sorted(matches, key=lambda m: (m[1], m[1] + m[3])):
            stop, end = start + length, inside + length
            span = last.get(n)
            new = length
            if span and start - span["stop"] <= MAX_GAP and end > span["end"]:
                new = min(length, stop - span["stop"], end - span["end"])
            else:
                span = last[n] = {"n": n, "start": start, "stop": stop, "end": end, "words": 0}
                spans.append(span)
            if new > 0:
                span["words"] += new
                span["stop"], span["end"] = max(stop, span["stop"]), end
        covered = [(s, min(1.0, s["words"] / self.sizes[s["n"]])) for s in spans]
        return [{"label": self.labels[s["n"]], "start": s["start"], "stop": s["stop"],
                 "covered": share} for s, share in covered if share >= MIN_COVERED]


def scan_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                  templates: Mapping[str, str] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Find licence phrases and licence texts in every document.

    Returns per row ``record`` (the ``keep`` columns) and ``result``: ``n_words``, the
    ``phrases`` with their start word, the covered template ``spans`` (label, word range,
    share of the licence text) and ``score``, the largest covered share; a phrase counts
    ``PHRASE_SCORE``. Null and empty texts have no words and score 0.
    """
    matcher = LicenseMatcher(templates, phrases)
    kind = pa.struct([("label", pa.string()), ("start", pa.int64())])
    span = pa.struct([*kind, ("stop", pa.int64()), ("covered", pa.float64())])

    def compute(texts: list[bytes]) -> pa.StructArray:
        counts, found = [], []
        for value in texts:
            words = plain_words(value)
            counts.append(len(words))
            found.append(matcher.find(words))
        return struct_array(
            n_words=pa.array(counts, pa.int64()),
            phrases=pa.array([f[0] for f in found], pa.list_(kind)),
            spans=pa.array([f[1] for f in found], pa.list_(span)),
            score=pa.array([f[2] for f in found], pa.float64()))

    return annotate(docs, text, compute, RESULT, keep)
