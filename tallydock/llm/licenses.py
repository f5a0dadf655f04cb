"""Detect licence notices using a positional inverted index of their rarest words.

The first pass computes the corpus-wide document frequency of each template word. The words with
the highest inverse document frequency (IDF) become a template's anchors. In the second pass, each
anchor in a document votes for every possible start position of its template, within the slack.
Only positions supported by two anchors are verified against the template, and a match requires
every key phrase. Neither pass shuffles text, and the index size depends only on the templates.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    sizes_to_bounds,
    find_group_indices,
    is_run_start,
    build_struct_lists,
)
from tallydock.llm.hashing import SortedHashes
from tallydock.llm.license_templates import TEMPLATES, Template
from tallydock.llm.tasks import (
    Columns,
    map_partitions,
    iter_text_slices,
    with_text_fields,
)
from tallydock.llm.words import ALPHANUMERIC, Words, split_words

_RESULT_SCHEMA = "n_words long, licenses array<struct<label string, start long, end long, score double>>"
_MIN_ANCHOR_MATCHES = 2

# Most words are not in the licence vocabulary, and a sparse directory rejects them in one lookup.
_DIRECTORY_SLOTS = 1 << 14


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 2,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in ``text``.

    Each match has a ``label``, the word offsets ``start`` and ``end`` (zero-based, end-exclusive)
    spanned by its key phrases, and a ``score`` of at least ``min_score``: the IDF-weighted fraction
    of template words found. Words and phrases may be up to ``slack`` words from their expected
    position. Matches are sorted by start and label, and may overlap.

    All rows are returned, including duplicates and null ids. Null or empty text has no words and
    no matches. Other columns are preserved unless their names collide with a result column.
    """
    vocabulary = _vocabulary(templates)
    idf = _inverse_document_frequencies(docs, vocabulary)
    patterns = [
        _CompiledTemplate.of(template, vocabulary, idf, min_score)
        for template in templates
    ]
    index = docs.sparkSession.sparkContext.broadcast(
        _AnchorIndex(vocabulary, patterns, min_score, slack)
    )
    return with_text_fields(docs, lambda texts: index.value.scan(texts), _RESULT_SCHEMA)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, ALPHANUMERIC, lower=True)


def _vocabulary(templates: Sequence[Template]) -> SortedHashes:
    template_texts = pa.array([template.wording for template in templates], pa.string())
    return SortedHashes(np.unique(_tokenize(template_texts).hashes), _DIRECTORY_SLOTS)


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: SortedHashes
) -> np.ndarray:
    doc_count_index = vocabulary.size

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocabulary.size + 1, np.int64)
        for batch in iter_text_slices(batches):
            words = _tokenize(batch["text"])
            terms = vocabulary.find(words.hashes)
            positions = np.flatnonzero(terms < vocabulary.size)
            doc_terms = np.unique(
                find_group_indices(words.bounds, positions) * len(counts)
                + terms[positions]
            )
            counts += np.bincount(doc_terms % len(counts), minlength=len(counts))
            counts[doc_count_index] += batch.num_rows
        yield np.flatnonzero(counts), counts[counts > 0]

    texts = docs.select(F.col("text").cast("string").alias("text"))
    totals = (
        map_partitions(texts, count_documents, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    frequencies = np.zeros(vocabulary.size + 1)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log((1 + frequencies[doc_count_index]) / (1 + frequencies[:-1]))


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as vocabulary ids (``terms``), their ``weights``, and offsets into them."""

    label: str
    terms: np.ndarray
    weights: np.ndarray
    phrases: list[range]
    optional: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(
        cls,
        template: Template,
        vocabulary: SortedHashes,
        idf: np.ndarray,
        min_score: float,
    ) -> _CompiledTemplate:
        text = template.wording if "[" in template.wording else f"[{template.wording}]"
        segments = _tokenize(pa.array(re.split(r"[\[\]]", text)))
        phrases = list(map(range, segments.bounds[1::2], segments.bounds[2::2]))
        if not all(phrases):
            raise ValueError(
                f"A key phrase of template {template.label!r} has no words"
            )
        terms = vocabulary.find(segments.hashes)
        weights = idf[terms] / idf[terms].sum()
        is_required = np.isin(np.arange(len(terms)), np.concatenate(phrases))
        anchors = _select_anchors(weights, is_required, min_score)
        return cls(
            template.label,
            terms,
            weights,
            phrases,
            np.flatnonzero(~is_required),
            anchors,
        )


def _select_anchors(
    weights: np.ndarray, is_required: np.ndarray, min_score: float
) -> np.ndarray:
    """Select just enough of a template's rarest words that any match must contain two of them."""
    by_rarity = np.argsort(-weights, kind="stable")
    miss_penalties = np.where(is_required, np.inf, weights)[by_rarity]
    for count in range(_MIN_ANCHOR_MATCHES, len(by_rarity)):
        lowest_penalties = np.sort(miss_penalties[:count])[
            : count - _MIN_ANCHOR_MATCHES + 1
        ]
        if lowest_penalties.sum() > 1 - min_score:
            return by_rarity[:count]
    return by_rarity


class _AnchorIndex:
    """Inverted index mapping each anchor word to its (template index, offset) postings."""

    def __init__(
        self,
        vocabulary: SortedHashes,
        patterns: list[_CompiledTemplate],
        min_score: float,
        slack: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._patterns = patterns
        self._min_score = min_score
        self._labels = sorted({pattern.label for pattern in patterns})
        self._shifts = np.array(sorted(range(-slack, slack + 1), key=abs))
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for pattern_index, pattern in enumerate(patterns):
            for offset in pattern.anchors.tolist():
                self._postings[int(pattern.terms[offset])].append(
                    (pattern_index, offset)
                )
        self._is_anchor = np.isin(np.arange(vocabulary.size + 1), list(self._postings))

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count and licence matches for each text."""
        words = _tokenize(texts)
        terms = self._vocabulary.find(words.hashes)
        matches = [(*np.zeros((4, 0), np.int64), np.zeros(0))]
        for pattern, doc_indices, origins in self._candidates(words, terms):
            matches.append(self._verify(pattern, words, terms, doc_indices, origins))
        doc_indices, labels, starts, ends, scores = map(np.concatenate, zip(*matches))
        # Deduplicate: several variants or alignments of a licence can match at the same position.
        order = np.lexsort((ends, -scores, labels, starts, doc_indices))
        best = order[is_run_start(doc_indices[order], starts[order], labels[order])]
        names = pa.array(self._labels, pa.string()).take(labels[best])
        fields = {
            "label": names,
            "start": starts[best],
            "end": ends[best],
            "score": scores[best],
        }
        return words.counts, build_struct_lists(doc_indices[best], len(texts), **fields)

    def _candidates(
        self, words: Words, terms: np.ndarray
    ) -> Iterator[tuple[_CompiledTemplate, np.ndarray, np.ndarray]]:
        """Yield each template with the documents and start positions that have enough anchor votes."""
        positions = np.flatnonzero(self._is_anchor[terms])
        positions = positions[np.argsort(terms[positions], kind="stable")]
        doc_indices = find_group_indices(words.bounds, positions)
        term_counts = np.bincount(terms[positions])
        bounds = sizes_to_bounds(term_counts)
        votes = defaultdict(list)
        doc_count = len(words.counts)
        for term in np.flatnonzero(term_counts).tolist():
            span = slice(bounds[term], bounds[term + 1])
            for pattern_index, offset in self._postings[term]:
                votes[pattern_index].append(
                    (positions[span] - offset) * doc_count + doc_indices[span]
                )
        for pattern_index, pattern_votes in votes.items():
            pattern = self._patterns[pattern_index]
            min_votes = min(_MIN_ANCHOR_MATCHES, len(pattern.anchors))
            if len(pattern_votes) >= min_votes:
                shifted_votes = (
                    np.concatenate(pattern_votes)[:, None] + self._shifts * doc_count
                )
                alignments, support = np.unique(shifted_votes, return_counts=True)
                if (support >= min_votes).any():
                    origins, candidate_docs = np.divmod(
                        alignments[support >= min_votes], doc_count
                    )
                    yield pattern, candidate_docs, origins

    def _verify(
        self,
        pattern: _CompiledTemplate,
        words: Words,
        terms: np.ndarray,
        doc_indices: np.ndarray,
        origins: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, label, start, end and score of each matching candidate."""
        doc_starts = words.bounds[doc_indices]
        doc_ends = words.bounds[doc_indices + 1]

        def match_term(offset: int) -> np.ndarray:
            """Check whether the template word at ``offset`` matches, per candidate and shift."""
            positions = origins[:, None] + offset + self._shifts
            in_bounds = (positions >= doc_starts[:, None]) & (
                positions < doc_ends[:, None]
            )
            return in_bounds & (
                terms.take(positions, mode="clip") == pattern.terms[offset]
            )

        scores, has_all_phrases, starts, ends = (
            np.ones(len(doc_indices)),
            True,
            doc_ends,
            doc_starts,
        )
        for offset in pattern.optional:
            scores -= pattern.weights[offset] * ~match_term(offset).any(axis=1)
        for phrase in pattern.phrases:
            phrase_matches = np.logical_and.reduce(
                [match_term(offset) for offset in phrase]
            )
            has_all_phrases &= phrase_matches.any(axis=1)
            shifted_origins = origins + self._shifts[phrase_matches.argmax(axis=1)]
            starts = np.minimum(starts, shifted_origins + phrase.start)
            ends = np.maximum(ends, shifted_origins + phrase.stop)
        labels = np.full(len(doc_indices), self._labels.index(pattern.label))
        is_match = has_all_phrases & (scores >= self._min_score)
        return tuple(
            x[is_match]
            for x in (
                doc_indices,
                labels,
                starts - doc_starts,
                ends - doc_starts,
                scores,
            )
        )
