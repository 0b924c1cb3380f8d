"""Term extraction (words and stems) and feature selection for text classification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import (
    from_byte_buffer,
    iter_chunk_slices,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
    to_byte_buffer,
)

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK, REPEATED_STEM_MARK = "*", "**"

_PAGE_BYTES = 2000
_WORDS_PER_REPEAT = 250
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class DocumentTerms:
    """The distinct terms of each text in a batch.

    A term is a lower-case word or a stem (word prefix) followed by ``*`` or ``**``. A ``**`` stem
    must occur at least twice and at least once per 250 words, since long texts repeat rare stems
    by chance.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = to_byte_buffer(texts)
        normalised = np.frombuffer(
            data.tobytes().translate(_NORMALISATION_TABLE).lower(), np.uint8
        )
        word_lists = pc.ascii_split_whitespace(from_byte_buffer(normalised, offsets))
        words = pc.dictionary_encode(word_lists.flatten())
        self._owners = pc.list_parent_indices(word_lists).to_numpy()
        self._words = words.indices.to_numpy()
        self._repeats = np.maximum(
            2, pc.list_value_length(word_lists).to_numpy() / _WORDS_PER_REPEAT
        )
        lower_words = pc.utf8_lower(words.dictionary).cast(pa.string())
        lengths = pc.utf8_length(lower_words).to_numpy()
        self._forms = [pc.if_else(lengths > 0, lower_words, None)]
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(
                pc.if_else(lengths >= length, lower_words, None), 0, length
            )
            for marker in (STEM_MARK, REPEATED_STEM_MARK):
                self._forms.append(pc.binary_join_element_wise(stems, marker, ""))

    def vocabulary(self) -> pa.Array:
        """Return all distinct candidate terms in the batch."""
        return pc.unique(pa.concat_arrays(self._forms)).drop_null()

    def within(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Match terms against a vocabulary; return sorted, distinct (text, term) index pairs."""
        pairs = []
        for forms in self._forms:
            vocab_indices = (
                pc.index_in(forms, value_set=vocabulary).fill_null(-1).to_numpy()
            )
            matches = np.flatnonzero((vocab_indices >= 0)[self._words])
            pairs.append(
                self._owners[matches] << 32 | vocab_indices[self._words[matches]]
            )
        sorted_pairs = np.sort(np.concatenate(pairs))
        run_starts = find_run_starts(sorted_pairs)
        text_indices, term_indices = np.divmod(sorted_pairs[run_starts], 1 << 32)
        requires_repeat = pc.ends_with(vocabulary, REPEATED_STEM_MARK).to_numpy(
            zero_copy_only=False
        )
        is_present = ~requires_repeat[term_indices] | (
            np.diff(run_starts, append=len(sorted_pairs)) >= self._repeats[text_indices]
        )
        return text_indices[is_present], term_indices[is_present]


class TermFeatures(NamedTuple):
    """A sparse document-term matrix as ``rows`` and ``terms`` indices, plus row sizes in bytes."""

    rows: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Sequence[str]) -> TermFeatures:
        """Extract features from a batch of texts."""
        indices = DocumentTerms(texts).within(pa.array(vocabulary, pa.string()))
        return cls(*indices, pc.binary_length(texts).to_numpy())

    @property
    def lengths(self) -> np.ndarray:
        """Log-scaled row sizes (0 if no term matches), to offset chance matches in long texts."""
        has_term = np.bincount(self.rows, minlength=len(self.sizes)) > 0
        return np.log1p(self.sizes / _PAGE_BYTES) * has_term

    def odds(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's log-odds. ``weights`` holds term weights, length weight, then bias."""
        term_scores = np.bincount(self.rows, weights[self.terms], len(self.sizes))
        return term_scores + weights[-2] * self.lengths + weights[-1]


def select_predictive_terms(
    sample: DataFrame, limit: int, min_precision: float, min_llr: float
) -> list[str]:
    """Select terms that predict positive rows, given ``text`` and a ``target`` between 0 and 1.

    Rows containing the term must have a mean target of at least ``min_precision`` that exceeds the
    sample mean with a log-likelihood ratio of at least ``min_llr``. Returns up to ``limit`` terms,
    ranked by target-weighted document frequency.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                terms = DocumentTerms(batch["text"][chunk])
                vocabulary = terms.vocabulary()
                text_indices, term_indices = terms.within(vocabulary)
                target_sum = np.bincount(
                    term_indices, batch["target"][chunk].to_numpy()[text_indices]
                ).astype(float)
                n = np.bincount(term_indices)
                term_counts = pa.record_batch(
                    {"term": vocabulary[: len(n)], "n": n, "mass": target_sum}
                )
                yield term_counts.filter(pa.array(n > 0))

    prior = sample.agg(F.avg("target")).first()[0]
    if not prior or prior == 1:
        return []
    counts = sample.select("text", "target").mapInArrow(
        count_terms, "term string, n long, mass double"
    )
    totals = counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("mass").alias("mass")
    )
    n, target_sum = F.col("n"), F.col("mass")
    negative_class_llr = F.coalesce(
        (n - target_sum) * F.log((1 - target_sum / n) / (1 - prior)), F.lit(0.0)
    )
    llr = target_sum * F.log(target_sum / n / prior) + negative_class_llr
    predictive_terms = totals.filter(
        (target_sum >= max(min_precision, prior) * n) & (llr >= min_llr)
    )
    top_terms = predictive_terms.orderBy(
        F.round(target_sum, 6).desc(), F.length("term").desc(), "term"
    ).limit(limit)
    return [row["term"] for row in top_terms.collect()]


def select_covering_terms(
    features: TermFeatures, targets: np.ndarray, min_precision: float, min_llr: float
) -> list[int]:
    """Select a small set of terms that explain the positive rows, using sequential covering.

    Each step picks the term with the highest log-likelihood ratio (see
    :func:`select_predictive_terms`), drops its rows and rescores on the rest. This excludes rare
    words that occur in positive rows by chance, as the true predictors already cover those rows.
    """
    rows = features.rows
    terms = features.terms
    is_uncovered = np.ones(len(targets), bool)
    selected = []
    while len(terms) and 0 < (prior := targets[is_uncovered].mean()) < 1:
        n = np.bincount(terms)
        target_sum = np.bincount(terms, targets[rows])
        llr = _log_likelihood_ratio(target_sum, n * prior) + _log_likelihood_ratio(
            n - target_sum, n * (1 - prior)
        )
        llr[target_sum <= max(min_precision, prior) * n] = -np.inf
        if llr.max() < min_llr:
            break
        selected.append(int(llr.argmax()))
        is_uncovered[rows[terms == selected[-1]]] = False
        rows, terms = rows[is_uncovered[rows]], terms[is_uncovered[rows]]
    return selected


def _log_likelihood_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return observed * np.log(
        np.divide(observed, expected, out=np.ones(len(observed)), where=observed > 0)
    )


def collect_features(
    sample: DataFrame, vocabulary: Sequence[str]
) -> tuple[TermFeatures, np.ndarray]:
    """Collect the features and ``target`` of a bounded sample. Raw text stays on the executors."""

    def extract_term_indices(texts: pa.Array) -> pa.Array:
        rows, terms, _ = TermFeatures.of(texts, vocabulary)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, terms.astype(np.int32))

    table = sample.select(
        map_texts(extract_term_indices, "array<int>"), F.octet_length("text"), "target"
    ).toArrow()
    terms, sizes, targets = (column.combine_chunks() for column in table.columns)
    feature_arrays = (pc.list_parent_indices(terms), terms.flatten(), sizes)
    return (
        TermFeatures(*(array.to_numpy() for array in feature_arrays)),
        targets.to_numpy(),
    )
