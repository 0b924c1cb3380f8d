"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Lexicon and regex labelling functions (voters) run on every document. A label model combines their
votes into soft labels, which train a linear classifier that generalizes beyond the voters' terms.
Manual labels are optional: they are used to learn additional lexicons, in any language, and to
anchor the label model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import map_texts
from gridcast.llm.corpus import doc_id, row_key, unique_column_name, whole_text
from gridcast.llm.label_model import LabelModel, fit_label_model, sigmoid
from gridcast.llm.minmax_hash import compute_shingle_sets, compute_signatures
from gridcast.llm.terms import (
    STEM_LENGTHS,
    STEM_MARK,
    TermFeatures,
    collect_features,
    select_covering_terms,
    select_predictive_terms,
)
from gridcast.llm.voters import DEFAULT_VOTERS, Voter, compute_vote_bitmasks
from gridcast.operators.frames import parallelism
from gridcast.sources.storage import materialize, scratch_scope

_MAX_VOTE_PATTERNS = 500_000
_MINHASH_PERMUTATIONS = 2
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class ToxicitySettings:
    """Voters, sample size limits and hyperparameters for fitting the lexicons and classifier.

    The label model is fitted on the votes of all documents. If some have manual labels, the rest
    are weighted by ``unlabelled_weight`` (Nigam et al., 2000). At full weight they would make the
    model discount the only voter for a low-resource language, as no other voter agrees with it.
    """

    voters: Sequence[Voter] = DEFAULT_VOTERS
    learned_lexicons: int = 12
    sample_toxic: int = 4_000
    sample_clean: int = 16_000
    vocabulary: int = 20_000
    voter_precision: float = 0.7
    feature_precision: float = 0.5
    evidence: float = 9.0
    unlabelled_weight: float = 0.1
    dropout: float = 0.3
    ridge: float = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on terms and length, with the voters and label model used to train it."""

    vocabulary: list[str]
    weights: np.ndarray
    voters: Sequence[Voter]
    label_model: LabelModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column in [0, 1], computed only from the full text.

        Null or empty text is scored as text with no vocabulary terms. All rows are returned,
        including duplicates, and no shuffle is required.
        """
        return docs.withColumn("score", self._scores())

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        score_col = unique_column_name(docs, "score")
        return (
            docs.withColumn(score_col, self._scores())
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )

    def _scores(self) -> Column:
        vocabulary = self.vocabulary
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(TermFeatures.of(texts, vocabulary).odds(weights)))

        return map_texts(score_batch, "double")


@scratch_scope()
def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on ``docs`` and optional ``labels`` with ``doc_id`` and 0/1 ``toxic`` columns.

    Labels with a null id, a null value or no matching document are ignored; conflicting labels
    resolve to toxic. With no documents or no toxicity signal, every text scores below 0.5.
    """
    if labels is None:
        labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    target = (F.col("toxic").cast("int") == 1).cast("double").alias("target")
    manual_labels = (
        labels.select(doc_id(), target).dropna().groupBy("doc_id").max("target")
    )
    manual_labels = materialize(manual_labels.toDF("doc_id", "target"), "labels")
    texts = docs.select(doc_id(), row_key().alias("row"), whole_text().alias("text"))
    signatures = _compute_signatures(texts)

    labelled = _sample_by_class(
        texts, signatures.join(manual_labels, "doc_id"), settings
    )
    voters = (*settings.voters, *_learn_lexicons(labelled, settings))
    bitmask = map_texts(
        lambda batch: compute_vote_bitmasks(batch, voters), "long"
    ).alias("votes")
    votes = materialize(texts.select("doc_id", "row", bitmask), "votes")
    votes = votes.join(manual_labels, "doc_id", "left")
    label_model = _fit_on_vote_patterns(votes, len(voters), settings.unlabelled_weight)

    posterior = F.coalesce("target", label_model.posterior_column(F.col("votes")))
    soft_labels = materialize(
        votes.select("row", posterior.alias("target")), "posteriors"
    )
    sample = _sample_by_class(texts, signatures.join(soft_labels, "row"), settings)
    terms = select_predictive_terms(
        sample, settings.vocabulary, settings.feature_precision, settings.evidence
    )
    weights = _fit_logistic(*collect_features(sample, terms), len(terms), settings)
    return ToxicityModel(terms, weights, voters, label_model)


def _compute_signatures(texts: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and min-max hash signature (``hashes``) of each distinct ``row``."""

    def hash_batch(batch: pa.Array) -> pa.Array:
        hashes = compute_signatures(
            compute_shingle_sets(batch, 5), _MINHASH_PERMUTATIONS, 0
        )
        return pa.array(list(hashes), pa.list_(pa.int64()))

    signatures = texts.select(
        "doc_id", "row", map_texts(hash_batch, "array<long>").alias("hashes")
    )
    return materialize(signatures.distinct(), "signatures")


def _sample_by_class(
    texts: DataFrame, targets: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample deduplicated (``text``, ``target``) rows per class, taking the lowest checksums."""
    deduplicated = _drop_near_duplicates(targets)
    is_toxic = F.col("target") >= 0.5
    toxic, clean = (
        deduplicated.filter(condition).orderBy("row.checksum").limit(limit)
        for condition, limit in (
            (is_toxic, settings.sample_toxic),
            (~is_toxic, settings.sample_clean),
        )
    )
    selected = texts.join(F.broadcast(toxic.union(clean)), "row")
    sample = (
        selected.groupBy("row", "target").agg(F.max("text").alias("text")).drop("row")
    )
    return materialize(sample.repartition(parallelism(texts.sparkSession)), "sample")


def _drop_near_duplicates(targets: DataFrame) -> DataFrame:
    """Deduplicate by MinHash so that copies of a toxic text don't make all its words look toxic.

    A row is kept if it sorts first within its class in every one of its hash buckets. This uses
    only aggregations, so a large group of duplicates is never collected in a single task.
    """
    candidate = F.struct("row.checksum", "row", "target").alias("own")
    hashes = targets.select(
        candidate, (F.col("target") >= 0.5).alias("toxic"), F.posexplode("hashes")
    )
    bucket_mins = hashes.groupBy("toxic", "pos", "col").agg(F.min("own").alias("own"))
    deduplicated = (
        bucket_mins.groupBy("own")
        .count()
        .filter(F.col("count") == 2 * _MINHASH_PERMUTATIONS)
    )
    return materialize(deduplicated.select("own.row", "own.target"), "distinct")


def _learn_lexicons(sample: DataFrame, settings: ToxicitySettings) -> list[Voter]:
    """Select a small set of terms covering the toxic examples and assign them to voters round-robin.

    Stems of the same word share a voter, so one word can't count as agreement between voters.
    """
    precision = settings.voter_precision
    evidence = settings.evidence
    # Use a lower threshold for candidates: a term gains evidence as others cover their examples.
    candidates = select_predictive_terms(
        sample, settings.vocabulary, precision, evidence / 2
    )
    if not candidates:
        return []
    stem_indices, lexicons = {}, defaultdict(list)
    for index in select_covering_terms(
        *collect_features(sample, candidates), precision, evidence
    ):
        term = candidates[index]
        stem = term[: min(STEM_LENGTHS)] if term.endswith(STEM_MARK) else term
        lexicons[
            stem_indices.setdefault(stem, len(stem_indices)) % settings.learned_lexicons
        ].append(term)
    return [
        Voter(f"learned_{lexicon_id}", terms) for lexicon_id, terms in lexicons.items()
    ]


def _fit_on_vote_patterns(
    votes: DataFrame, n_voters: int, unlabelled_weight: float
) -> LabelModel:
    """Fit the label model, collecting only vote pattern counts (its sufficient statistics)."""
    pattern_counts = votes.groupBy("votes", "target").count()
    patterns = (
        pattern_counts.orderBy("votes", "target")
        .limit(_MAX_VOTE_PATTERNS + 1)
        .toArrow()
    )
    if len(patterns) > _MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The voters combine in over {_MAX_VOTE_PATTERNS} ways; merge some of them"
        )
    vote_matrix = patterns["votes"].to_numpy()[:, None] >> np.arange(n_voters) & 1
    counts = patterns["count"].to_numpy()
    labels = patterns["target"].to_numpy()
    if not np.isnan(labels).all():
        counts = counts * np.where(np.isnan(labels), unlabelled_weight, 1)
    return fit_label_model(vote_matrix, counts, labels)


def _fit_logistic(
    features: TermFeatures,
    targets: np.ndarray,
    n_terms: int,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Fit the term, length and bias weights with AdaGrad on soft-label cross-entropy.

    Toxic terms tend to co-occur, so each step applies dropout to make every term predictive on its
    own. Term weights are constrained to be non-negative, and the length weight to be non-positive.
    """
    rng = np.random.default_rng(0)
    weights = np.append(np.zeros(n_terms + 1), -1.0)
    squared_grad_sum = np.ones(n_terms + 2)
    for _ in range(_TRAINING_STEPS):
        keep_mask = np.append(rng.random(n_terms) >= settings.dropout, [True, True])
        errors = sigmoid(features.odds(keep_mask * weights)) - targets
        term_gradient = np.bincount(features.terms, errors[features.rows], n_terms)
        gradient = keep_mask * np.append(
            term_gradient, [errors @ features.lengths, errors.sum()]
        )
        gradient[:-1] += settings.ridge * weights[:-1]
        squared_grad_sum += gradient**2
        weights -= 2 * gradient / np.sqrt(squared_grad_sum)
        weights[:n_terms], weights[n_terms] = np.maximum(weights[:n_terms], 0), min(
            weights[n_terms], 0
        )
    return weights
