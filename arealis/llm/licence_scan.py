"""Detects licence notices with a paragraph classifier and confirms each match against its licence family's templates."""

from __future__ import annotations

import random
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from arealis.llm.documents import Columns, annotate_documents
from arealis.llm.kernels.arrays import GOLDEN, Spans, mix64, owners
from arealis.llm.kernels.linear import SparseRows, fit_one_vs_rest, logistic
from arealis.llm.kernels.text import ALPHANUMERIC, TextBatch
from arealis.llm.licence_notices import (
    LICENCE_FAMILIES,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    RIGHTS_RESERVED_NOTICES,
    UNLISTED_FAMILY,
    LicenceFamily,
)

UNKNOWN = "unknown"
RESULT_SCHEMA = (
    "n_paragraphs long, has_license boolean, license string, licenses array<string>, findings array<struct<start: int, "
    "end: int, family: string, probability: double, similarity: double, confirmed: boolean>>"
)
EXAMPLES_PER_TEMPLATE = 10
HOLD_OUT_EVERY = 4
# Number of characters before a licence name to search for a grant phrase.
GRANT_CONTEXT_SIZE = 200

_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_PREFILTER_BITS = 18
_SPDX_TAG = "SPDX-License-Identifier:"
_GRANT_PATTERN = re.compile(
    r"\b(re)?(licen[cs]|releas|distribut|publish|offer|provid|shar|avail|waiv|modif|fall)\w*\b.*\b(under|as)\b"
    r"|\b((is|are) under|(governed|covered) by|subject to|uses?|copy of the)\b|licen[cs]e(-identifier)?\s*:",
    re.IGNORECASE | re.DOTALL,
)
_NEGATION_PATTERN = re.compile(
    r"(\b(not|never|no longer|neither|nor)\b|n['’]t\b)[^,;:]*$", re.IGNORECASE
)
_HEADING_PATTERN = re.compile(
    r"\W*(the\s+)?@\W*(v(ersion)?\W*\d.*|\(\w+\))?", re.IGNORECASE
)

Example = tuple[str, Collection[str]]


class _FamilyTemplates(NamedTuple):
    """Templates for one licence family: n-gram sets for its notices and names, and regexes for names and SPDX tags."""

    notices: dict[str, frozenset[int]]
    names: tuple[frozenset[int], ...]
    name_pattern: re.Pattern
    tag_pattern: re.Pattern
    badges: bool

    def compare(
        self, paragraph: str, ngrams: set[int], min_similarity: float
    ) -> tuple[float, set[str]]:
        """Return the highest fraction of any template's n-grams found in the paragraph, and the confirming matches."""
        similarities = {
            notice: len(template & ngrams) / len(template)
            for notice, template in self.notices.items()
        }
        evidence = {
            notice
            for notice, similarity in similarities.items()
            if similarity >= min_similarity
        }
        evidence |= {match[0] for match in self.tag_pattern.finditer(paragraph)}
        evidence |= {
            match[0]
            for match in self.name_pattern.finditer(paragraph)
            if _is_granted(match, self.badges)
        }
        return (
            max(
                [
                    *similarities.values(),
                    *(
                        len(template & ngrams) / len(template)
                        for template in self.names
                        if template
                    ),
                ]
            ),
            evidence,
        )


@dataclass(frozen=True)
class LicenceModel:
    """One-vs-rest logistic regression over a paragraph's binary word unigram and bigram features.

    Each licence family is a class, and class 0, ``unknown``, covers unlisted licences. Classification is multi-label:
    most paragraphs have no label, and some have several.
    """

    classes: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    templates: tuple[_FamilyTemplates, ...]

    @classmethod
    def fit(
        cls,
        families: Mapping[str, LicenceFamily] = LICENCE_FAMILIES,
        examples: Sequence[Example] = (),
        penalty: float = 0.1,
    ) -> LicenceModel:
        """Train on the families' templates and any extra ``examples``, each a paragraph with zero or more labels.

        Some phrasings and unlisted licences are held out to calibrate the probabilities. The temperature and the biases
        of the known and unknown classes are chosen to minimise log loss on that set (Guo et al. 2017).
        """
        families = {UNKNOWN: UNLISTED_FAMILY, **families}
        train_set, calibration_set = build_labelled_paragraphs(families)
        train_set += examples
        vocabulary = np.unique(
            _extract_text_ngrams([paragraph for paragraph, _ in train_set])[1]
        )

        def vectorise(texts: Sequence[str]) -> SparseRows:
            return _vectorise_ngrams(
                *_extract_text_ngrams(texts), len(texts), vocabulary
            )

        def build_features_and_labels(
            dataset: Sequence[Example],
        ) -> tuple[SparseRows, np.ndarray]:
            return vectorise([x[0] for x in dataset]), np.array(
                [[name in x[1] for name in families] for x in dataset]
            )

        def build_templates(name: str, family: LicenceFamily) -> _FamilyTemplates:
            return _FamilyTemplates(
                dict(zip(family.notices, _rows_to_sets(vectorise(family.notices)))),
                _rows_to_sets(vectorise([*family.names, *family.spdx_ids])),
                re.compile(
                    (
                        r"(?<=\w )licen[cs]e\b"
                        if name == UNKNOWN
                        else _build_names_pattern(family.names)
                    ),
                    re.IGNORECASE,
                ),
                re.compile(
                    rf"{_SPDX_TAG}.{{0,{GRANT_CONTEXT_SIZE}}}?{_build_names_pattern(family.spdx_ids)}",
                    re.IGNORECASE,
                ),
                family.badges,
            )

        weights, biases = fit_one_vs_rest(
            *build_features_and_labels(train_set), len(vocabulary), penalty
        )
        features, labels = build_features_and_labels(calibration_set)
        scale, shifts = _calibrate(features.dot(weights) + biases, labels)
        templates = tuple(build_templates(*item) for item in families.items())
        return cls(
            tuple(families),
            vocabulary,
            scale * weights,
            scale * (biases + shifts),
            templates,
        )

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = 0.2,
        min_similarity: float = 0.85,
    ) -> DataFrame:
        """Classify every paragraph of every document, without a shuffle.

        Paragraphs are split at blank lines and at lines that end a sentence, so line-wrapped notices stay intact. Each
        class that reaches ``min_probability`` produces a finding. A finding is confirmed if the paragraph contains at
        least ``min_similarity`` of the n-grams of one of the family's notices, contains its SPDX tag, or names it in a
        grant or heading. Passing or negated mentions do not confirm a finding. "All rights reserved" counts only if
        nothing else is confirmed.

        Adds ``n_paragraphs``; ``findings``, with character offsets; ``licenses``, the sorted confirmed classes;
        ``has_license``; and ``license``, the most probable confirmed family (the first on a tie), or "unknown" if there
        is none. Null or empty text has no paragraphs. Duplicate rows are scanned individually.
        """
        return annotate_documents(
            docs,
            lambda texts: self._scan(texts, min_probability, min_similarity),
            RESULT_SCHEMA,
        )

    def _scan(
        self, texts: TextBatch, min_probability: float, min_similarity: float
    ) -> Columns:
        paragraphs, (fingerprints, words) = _split_paragraphs(
            texts
        ), texts.word_fingerprints(ALPHANUMERIC)
        bounds = np.append(
            np.searchsorted(words.start, paragraphs.start), len(words.start)
        )
        features = _vectorise_ngrams(
            *_extract_ngrams(fingerprints, bounds), len(paragraphs.start), self.ngrams
        )
        probabilities = logistic(features.dot(self.weights) + self.biases)

        findings = [[] for _ in range(texts.n_texts)]
        char_spans = texts.in_characters(paragraphs)
        doc_indices = paragraphs.owner
        for row, class_index in np.argwhere(probabilities >= min_probability):
            paragraph = texts.raw[paragraphs.start[row] : paragraphs.end[row]].decode(
                errors="replace"
            )
            ngram_ids = set(
                features.columns[
                    features.bounds[row] : features.bounds[row + 1]
                ].tolist()
            )
            similarity, evidence = self.templates[class_index].compare(
                paragraph, ngram_ids, min_similarity
            )
            findings[doc_indices[row]].append(
                {
                    "start": char_spans.start[row],
                    "end": char_spans.end[row],
                    "family": self.classes[class_index],
                    "probability": probabilities[row, class_index],
                    "similarity": similarity,
                    "grounds": evidence,
                }
            )
        confirmed = [_confirm_findings(doc_findings) for doc_findings in findings]
        known = [
            [finding for finding in doc_findings if finding["family"] != UNKNOWN]
            for doc_findings in confirmed
        ]
        best = [
            max(
                doc_findings,
                key=lambda finding: finding["probability"],
                default={"family": UNKNOWN},
            )
            for doc_findings in known
        ]
        return {
            "n_paragraphs": np.diff(paragraphs.bounds),
            "has_license": [bool(doc_findings) for doc_findings in confirmed],
            "license": [finding["family"] for finding in best],
            "licenses": [
                sorted({finding["family"] for finding in doc_findings})
                for doc_findings in confirmed
            ],
            "findings": findings,
        }


def build_labelled_paragraphs(
    families: Mapping[str, LicenceFamily],
) -> tuple[list[Example], list[Example]]:
    """Build training and calibration sets that share no grant template, hard negative or unlisted licence name."""

    def select_split(items: Sequence[str], held_out: bool) -> tuple[str, ...]:
        return tuple(
            item
            for i, item in enumerate(items, 1)
            if (i % HOLD_OUT_EVERY == 0) == held_out
        )

    splits = []
    for held_out in (False, True):
        split_families = {
            name: LicenceFamily(family.names) if held_out else family
            for name, family in families.items()
        }
        split_families[UNKNOWN] = split_families[UNKNOWN]._replace(
            names=select_split(split_families[UNKNOWN].names, held_out)
        )
        splits.append(
            _generate_examples(
                split_families,
                select_split(GRANT_TEMPLATES, held_out),
                select_split(HARD_NEGATIVES, held_out),
            )
        )
    train_labels = dict(splits[0])
    return splits[0], [
        example for example in splits[1] if example[0] not in train_labels
    ]


def _generate_examples(
    families: Mapping[str, LicenceFamily],
    grants: Sequence[str],
    negatives: Sequence[str],
) -> list[Example]:
    """Generate variants of each template (standalone, within filler text or dual-licensed), plus negative examples."""
    rng = random.Random(0)
    tag_template = f"{_SPDX_TAG} {{}}"
    titles = [
        (title, name) for name, family in families.items() for title in family.names
    ]
    spdx_ids = [
        (spdx_id, name)
        for name, family in families.items()
        for spdx_id in family.spdx_ids
    ]

    def sample_filler() -> str:
        words = " ".join(rng.sample(negatives, rng.randint(1, 4))).split()
        return " ".join(
            words[rng.randrange(len(words)) :][: rng.choice([1, 3, 10, 100])]
        )

    notices = [
        (notice, {name})
        for name, family in families.items()
        for notice in family.notices * EXAMPLES_PER_TEMPLATE
    ]
    for templates, licences, separator in (
        (grants, titles, " or the "),
        ([tag_template] * EXAMPLES_PER_TEMPLATE, spdx_ids, " OR "),
    ):
        for template, primary in (
            (template, primary) for primary in licences for template in templates
        ):
            selected = dict(
                [primary, rng.choice([primary, primary, primary, rng.choice(licences)])]
            )
            notices.append(
                (template.format(separator.join(selected)), set(selected.values()))
            )
    examples: list[Example] = [(sentence, ()) for sentence in negatives * 3]
    for notice, labels in notices:
        examples += [
            (
                rng.choice(
                    [notice, notice, f"{sample_filler()} {notice} {sample_filler()}"]
                ),
                labels,
            ),
            (sample_filler(), ()),
        ]
    return examples


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the inverse temperature and two bias shifts: one for the unknown class and one for all others.

    Labels are smoothed by one pseudo-count (Platt 1999) to avoid overconfidence when the model makes no errors.
    """
    n_positive = labels.sum(axis=0)
    n_negative = (~labels).sum(axis=0)
    targets = np.where(labels, 1 - 1 / (n_positive + 2), 1 / (n_negative + 2))
    is_unknown = np.arange(len(n_positive)) == 0
    scales = np.geomspace(0.5, 3, 12)
    shifts = np.linspace(-3, 3, 25)
    grid_logits = scales[:, None, None, None] * (logits + shifts[:, None, None])
    losses = (np.logaddexp(0, grid_logits) - targets * grid_logits).sum(
        axis=2
    ) @ np.column_stack([is_unknown, ~is_unknown])
    best_index = losses.min(axis=1).sum(axis=1).argmin()
    return scales[best_index], np.where(
        is_unknown, *shifts[losses[best_index].argmin(axis=0)]
    )


def _confirm_findings(findings: list[dict]) -> list[dict]:
    """Mark in place and return a document's findings that have evidence and that no more specific one supersedes."""
    granted = [
        finding
        for finding in findings
        if finding["grounds"] - set(RIGHTS_RESERVED_NOTICES)
    ]
    known_starts = {
        finding["start"] for finding in granted if finding["family"] != UNKNOWN
    }
    for finding in findings:
        evidence = finding.pop("grounds") - set(
            RIGHTS_RESERVED_NOTICES if granted else ()
        )
        finding["confirmed"] = bool(evidence) and not (
            finding["family"] == UNKNOWN and finding["start"] in known_starts
        )
    return [finding for finding in findings if finding["confirmed"]]


def _is_granted(match: re.Match, is_badge: bool) -> bool:
    before = match.string[max(match.start() - GRANT_CONTEXT_SIZE, 0) : match.start()]
    after = match.string[match.end() : match.end() + GRANT_CONTEXT_SIZE]
    sentence = re.split(r"[.!?]\s", before)[-1]
    line = f"{before.rpartition('\n')[2]}@{after.partition('\n')[0]}"
    return not _NEGATION_PATTERN.search(sentence) and bool(
        is_badge or _GRANT_PATTERN.search(sentence) or _HEADING_PATTERN.fullmatch(line)
    )


def _build_names_pattern(names: Sequence[str]) -> str:
    """Build a regex that matches any of the names, allowing any non-word characters between their words."""
    return rf"\b({'|'.join(r'\W+'.join(re.findall(r'\w+', name)) for name in names) or '(?!)'})\b"


def _split_paragraphs(texts: TextBatch) -> Spans:
    words = texts.words()
    word_after_newline = np.searchsorted(
        words.start, np.flatnonzero(texts.data == ord("\n"))
    )
    newline_counts = np.bincount(word_after_newline, minlength=len(words.start) + 1)
    is_paragraph_start = (
        newline_counts + np.append(False, _IS_SENTENCE_END[texts.data[words.end - 1]])
        > 1
    )
    is_paragraph_start[words.bounds] = True
    first_words = np.flatnonzero(is_paragraph_start)
    return Spans(
        words.start[first_words[:-1]],
        words.end[first_words[1:] - 1],
        np.searchsorted(first_words, words.bounds),
    )


def _extract_ngrams(
    fingerprints: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and fingerprint of every unigram and bigram. Bigrams never span rows."""
    row_indices = owners(bounds)
    is_same_row = row_indices[1:] == row_indices[:-1]
    bigrams = mix64(fingerprints[:-1] * GOLDEN + fingerprints[1:])
    return np.concatenate([row_indices, row_indices[1:][is_same_row]]), np.concatenate(
        [fingerprints, bigrams[is_same_row]]
    )


def _extract_text_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    fingerprints, words = TextBatch.read(list(texts)).word_fingerprints(ALPHANUMERIC)
    return _extract_ngrams(fingerprints, words.bounds)


def _vectorise_ngrams(
    row_indices: np.ndarray, ngrams: np.ndarray, n_rows: int, vocabulary: np.ndarray
) -> SparseRows:
    """Encode n-grams as binary features over a sorted vocabulary. A prefilter on the high bits avoids most searches."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> 64 - _PREFILTER_BITS] = True
    candidates = np.flatnonzero(
        prefilter.take((ngrams >> 64 - _PREFILTER_BITS).view(np.int64))
    )
    column_indices = np.minimum(
        np.searchsorted(vocabulary, ngrams[candidates]), len(vocabulary) - 1
    )
    in_vocabulary = vocabulary[column_indices] == ngrams[candidates]
    return SparseRows.indicators(
        row_indices[candidates[in_vocabulary]], column_indices[in_vocabulary], n_rows
    )


def _rows_to_sets(rows: SparseRows) -> tuple[frozenset[int], ...]:
    return tuple(
        frozenset(rows.columns[start:end].tolist())
        for start, end in pairwise(rows.bounds)
    )
