"""Detect licences with a paragraph classifier and verify predictions by template matching.

A logistic regression on word unigrams and bigrams assigns each paragraph a licence family or
`UNKNOWN`. It is trained on the `licence_texts` templates, augmented with prefixes, suffixes and a
bounded corpus sample, and calibrated on held-out examples. A predicted family is reported only if
the paragraph also contains most of one of its templates. The scan is one pass with no shuffle.
"""

import random
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loglens.llm.hashing import Words, ngram_hashes, is_non_whitespace
from loglens.llm.licence_texts import (
    TEMPLATE_SUFFIXES,
    HARD_NEGATIVES,
    TEMPLATE_PREFIXES,
    TEMPLATES,
)
from loglens.llm.ragged import Ragged, map_blocks, run_starts
from loglens.llm.softmax import SparseLogistic, fit_sparse_logistic, softmax
from loglens.llm.tables import hash_sample, as_text

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 1000
MIN_CONFIDENCE = 0.5
MIN_TEMPLATE_COVERAGE = 0.85

_EXAMPLES_PER_TEMPLATE = 30
_BACKGROUND_CHARS = 400
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "family": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "confidence": pa.float64(),
            "template_coverage": pa.float64(),
        }
    )
)


def _hash_words(texts: Ragged) -> Ragged:
    """Tokenise lower-cased texts into alphanumeric words and return the word hashes per text."""
    data = texts.values
    word_mask = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # Exclude Latin-1 symbols and general punctuation and symbols by their UTF-8 lead bytes.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        symbol_starts = np.flatnonzero(data[: len(data) - width + 1] == lead_byte)
        word_mask[symbol_starts[:, None] + np.arange(width)] = False
    return Words.of(texts, word_mask).hashes


def _hash_words_from_strings(texts: Iterable[str]) -> Ragged:
    return _hash_words(Ragged.of_bytes(pc.ascii_lower(pa.array(texts, pa.string()))))


def _split_paragraphs(texts: Ragged) -> Ragged:
    """Split texts at blank lines and at newlines that follow a sentence, ignoring line wraps."""
    data = texts.values
    newlines = np.flatnonzero(data == ord("\n"))
    non_whitespace = np.concatenate([[True], is_non_whitespace(data), [False]])
    word_ends = np.flatnonzero(non_whitespace[:-1] & ~non_whitespace[1:]) - 1
    prev_word_ends = word_ends[np.searchsorted(word_ends, newlines) - 1]
    is_blank_line = prev_word_ends <= np.concatenate([[-1], newlines[:-1]])
    split_offsets = (
        newlines[is_blank_line | np.isin(data[prev_word_ends], list(b".!?"))] + 1
    )
    return Ragged(data, np.union1d(texts.offsets, split_offsets))


@dataclass(frozen=True)
class _Features:
    """The n-gram vocabulary, with a prefilter on the top hash bits to reject most other n-grams."""

    grams: np.ndarray
    may_be_known: np.ndarray

    @classmethod
    def of(cls, words: Ragged) -> "_Features":
        ngrams = np.union1d(words.values, ngram_hashes(words, 2).values)
        return cls(
            ngrams, np.bincount((ngrams >> 48).view(np.int64), minlength=1 << 16) > 0
        )

    def found_in(self, words: Ragged) -> Ragged:
        """Return the distinct feature ids of the in-vocabulary n-grams in each row of words."""
        entries = []
        for ngrams in (words, ngram_hashes(words, 2)):
            candidates = np.flatnonzero(
                self.may_be_known[(ngrams.values >> 48).view(np.int64)]
            )
            feature_ids = np.searchsorted(self.grams[:-1], ngrams.values[candidates])
            row_ids = np.repeat(
                np.arange(len(ngrams)),
                np.diff(np.searchsorted(candidates, ngrams.offsets)),
            )
            entries.append(
                (row_ids << 32 | feature_ids)[
                    self.grams[feature_ids] == ngrams.values[candidates]
                ]
            )
        entries = np.sort(np.concatenate(entries))
        entries = entries[run_starts(entries)]
        offsets = np.searchsorted(entries >> 32, np.arange(len(words) + 1))
        return Ragged(entries & 0xFFFFFFFF, offsets)


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier.

    Class 0 is `UNKNOWN`. `templates` holds each class's templates as sets of bigram hashes.
    """

    families: tuple[str, ...]
    templates: tuple[tuple[frozenset[int], ...], ...]
    features: _Features
    classifier: SparseLogistic

    def probabilities(self, paragraphs: Iterable[str]) -> np.ndarray:
        """Return each paragraph's calibrated class probabilities, in the order of `families`."""
        return self._probabilities(_hash_words_from_strings(paragraphs))

    def _probabilities(self, words: Ragged) -> np.ndarray:
        return softmax(self.classifier.logits(self.features.found_in(words)))

    def findings(
        self, column: pa.Array, min_confidence: float, min_coverage: float
    ) -> pa.Array:
        """Return each text's findings that meet both thresholds, in paragraph order."""
        texts = Ragged.of_bytes(pc.ascii_lower(column))
        paragraphs = _split_paragraphs(texts)
        words = _hash_words(paragraphs)
        probs = self._probabilities(words)
        predictions = probs.argmax(axis=1)
        candidates = np.flatnonzero(
            (predictions > 0) & (probs.max(axis=1) >= min_confidence)
        )
        candidate_bigrams = ngram_hashes(words.take(candidates), 2)
        results = [[] for _ in range(len(texts))]
        for i, paragraph_idx in enumerate(candidates):
            bigrams, label = (
                set(candidate_bigrams[i].tolist()),
                predictions[paragraph_idx],
            )
            coverage = max(
                len(template & bigrams) / len(template)
                for template in self.templates[label]
            )
            if coverage >= min_coverage:
                row = (
                    np.searchsorted(
                        texts.offsets, paragraphs.offsets[paragraph_idx], "right"
                    )
                    - 1
                )
                start, end = (
                    paragraphs.offsets[paragraph_idx : paragraph_idx + 2]
                    - texts.offsets[row]
                )
                confidence = probs[paragraph_idx, label]
                results[row].append(
                    (self.families[label], start, end, confidence, coverage)
                )
        return pa.array(results, _FINDINGS_TYPE)


def sample_background(
    docs: DataFrame, text_column: str = "text", size: int = BACKGROUND_PARAGRAPHS
) -> list[str]:
    """Sample up to `size` mid-document passages by hash, for use as background training text."""
    text = as_text(text_column)
    midpoint = (F.length(text) / 2).cast("int")
    passage = F.substring(text, midpoint, _BACKGROUND_CHARS).alias("passage")
    sample_df = hash_sample(docs.select(passage), "passage", size)
    return [row.passage for row in sample_df.collect()]


def _generate_training_examples(
    templates: Sequence[Sequence[str]], background: list[str]
) -> list[tuple[str, int]]:
    """Return shuffled `(text, label)` pairs of augmented templates and background negatives."""
    rng = random.Random(0)

    def sample_context() -> str:
        return rng.choice(background) if background and rng.random() < 0.3 else ""

    fragments = [
        passage[: rng.randrange(20)] for passage in [*background, *HARD_NEGATIVES]
    ]
    examples = [
        (passage, 0) for passage in [*background, *fragments, *TEMPLATE_SUFFIXES]
    ]
    examples += [("", 0)] * (_EXAMPLES_PER_TEMPLATE * len(templates))
    for label, class_templates in enumerate(templates):
        # "All rights reserved" may precede any licence, but must not appear in `UNKNOWN` examples.
        prefixes = [
            prefix for prefix in TEMPLATE_PREFIXES if label or "reserved" not in prefix
        ]
        for template in class_templates:
            examples += [(template, label)] * 3
            for _ in range(_EXAMPLES_PER_TEMPLATE):
                prefix = rng.choice(["", rng.choice(prefixes)])
                suffix = rng.choice(["", rng.choice(TEMPLATE_SUFFIXES)])
                examples.append(
                    (
                        f"{sample_context()} {prefix} {template} {suffix} {sample_context()}",
                        label,
                    )
                )
    rng.shuffle(examples)
    return examples


def _build_bigram_sets(texts: Sequence[str]) -> tuple[frozenset[int], ...]:
    bigrams = ngram_hashes(_hash_words_from_strings(texts), 2)
    return tuple(frozenset(bigrams[row].tolist()) for row in range(len(bigrams)))


def fit_licence_model(
    background: Sequence[str], templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> LicenceModel:
    """Fit the classifier on 75% of the generated examples and calibrate it on the rest.

    Templates must have at least two words. Background passages that contain one are excluded.
    """
    bigram_sets = (
        (),
        *(
            _build_bigram_sets(family_templates)
            for family_templates in templates.values()
        ),
    )
    all_templates = [template for family in bigram_sets for template in family]
    if not all(all_templates):
        raise ValueError("A licence template needs at least two words")
    passages = zip(background, _build_bigram_sets(background))
    background = [
        text
        for text, bigrams in passages
        if not any(map(bigrams.issuperset, all_templates))
    ]

    templates_by_class = [HARD_NEGATIVES, *templates.values()]
    features = _Features.of(
        _hash_words_from_strings(
            list(chain(TEMPLATE_PREFIXES, TEMPLATE_SUFFIXES, *templates_by_class))
        )
    )
    texts, labels = zip(*_generate_training_examples(templates_by_class, background))
    feature_rows = features.found_in(_hash_words_from_strings(texts))
    labels = np.array(labels)
    holdout_idx, train_idx = np.split(np.arange(len(labels)), [len(labels) // 4])
    shape = (len(features.grams), len(templates_by_class))
    uncalibrated = fit_sparse_logistic(
        feature_rows.take(train_idx), labels[train_idx], shape
    )
    classifier = uncalibrated.calibrated(
        feature_rows.take(holdout_idx), labels[holdout_idx], shifted_class=0
    )
    return LicenceModel((UNKNOWN, *templates), bigram_sets, features, classifier)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    text_column: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
    min_coverage: float = MIN_TEMPLATE_COVERAGE,
) -> DataFrame:
    """Add `findings`, `families` and `licence` columns, overwriting any with those names.

    Each paragraph yields at most one finding: its family, byte range, confidence and template
    coverage. `families` lists the distinct families in sorted order. `licence` is the family with
    the highest confidence, with ties going to the name that sorts last. It is `UNKNOWN` if there
    are no findings, as for null or empty text. Rows are scanned independently, without truncation
    or deduplication.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return map_blocks(
            lambda block: model.findings(block, min_confidence, min_coverage), texts
        )

    top_finding = F.array_max(F.arrays_zip("findings.confidence", "findings.family"))
    return docs.withColumn("findings", scan(as_text(text_column))).withColumns(
        {
            "families": F.array_sort(F.array_distinct("findings.family")),
            "licence": F.coalesce(top_finding.family, F.lit(UNKNOWN)),
        }
    )
