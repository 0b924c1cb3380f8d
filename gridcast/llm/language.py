"""Language identification with a byte-level CNN trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import map_texts, lengths_to_offsets, ranges, to_byte_buffer
from gridcast.llm.byte_cnn import PADDING_ID, ByteCNN
from gridcast.llm.corpus import with_struct_fields
from gridcast.operators.frames import map_lookup

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class LanguageSettings:
    """Network and training settings. ``sample_windows`` caps the sample collected to the driver."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_depth: int = 8
    sample_windows: int = 20_000
    steps: int = 500
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier and its class labels."""

    languages: tuple[str, ...]
    network: ByteCNN
    window: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its probability ``score``, using only the text.

        The full text is split into windows, whose probabilities are averaged, weighted by byte
        count. Ties are broken alphabetically. Texts that are null or contain no letters get ``und``
        and 0, as do all texts if the training set was empty. All rows are preserved, including
        duplicates, and no shuffle is required.
        """
        predictions = map_texts(self._identify, "lang_pred string, score double")
        return with_struct_fields(docs, predictions, "lang_pred", "score")

    def _identify(self, texts: pa.Array) -> pa.Array:
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            windows, starts = split_into_windows(texts.filter(has_letter), self.window)
            byte_counts = (windows != PADDING_ID).sum(axis=1, keepdims=True)
            totals = np.add.reduceat(
                self.network.probabilities(windows) * byte_counts, starts
            )
            class_ids[has_letter] = totals.argmax(axis=1)
            scores[has_letter] = totals.max(axis=1) / totals.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_identifier(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters."""
    sample = _sample_windows(
        labelled.select("text", "lang").dropna(subset="lang"), settings
    )
    languages, class_ids = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    architecture = (
        settings.widths,
        settings.filters_per_width,
        settings.embedding_depth,
    )
    network = ByteCNN.untrained(len(languages), *architecture, settings.seed)
    if len(sample):
        windows, _ = split_into_windows(
            sample["window"].combine_chunks(), settings.window
        )
        network.train(windows, class_ids, settings.steps, settings.seed)
    return LanguageIdentifier(tuple(languages.tolist()), network, settings.window)


def split_into_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows covering non-empty texts, and each text's first window index."""
    data, offsets = to_byte_buffer(texts)
    counts = -(-np.diff(offsets) // length)
    starts = (
        np.repeat(offsets[:-1], counts) + ranges(np.zeros_like(counts), counts) * length
    )
    windows = sliding_window_view(np.pad(data.astype(np.int16), (0, length)), length)[
        starts
    ]
    last_indices = lengths_to_offsets(counts)[1:] - 1
    in_bounds = np.arange(length) < (offsets[1:] - starts[last_indices])[:, None]
    windows[last_indices] = np.where(in_bounds, windows[last_indices], PADDING_ID)
    return windows, last_indices + 1 - counts


def _sample_windows(labelled: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Sample windows at hash-based offsets, approximately balanced across languages."""
    doc_counts = dict(labelled.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, so it can't hold languages"
        )
    if not doc_counts:
        return pa.table({"lang": [], "window": []})
    quota = settings.sample_windows / len(doc_counts)
    sample_rate = map_lookup(
        {lang: quota / n for lang, n in doc_counts.items()}, F.col("lang")
    )
    text_hash = F.xxhash64("text", F.lit(settings.seed))
    num_samples = F.floor(sample_rate + F.pmod(text_hash, F.lit(1 << 40)) / (1 << 40))
    candidates = labelled.filter(F.col("text").rlike(_LETTER_PATTERN)).select(
        "lang",
        F.col("text").cast("binary").alias("bytes"),
        text_hash.alias("luck"),
        F.least(num_samples, F.ceil(F.octet_length("text") / settings.window)).alias(
            "draws"
        ),
    )
    num_offsets = F.greatest(F.length("bytes") - settings.window + 1, F.lit(1))
    windows = F.transform(
        F.sequence(F.lit(1), "draws"),
        lambda i: F.substring(
            "bytes",
            F.pmod(F.xxhash64("luck", i), num_offsets).cast("int") + 1,
            settings.window,
        ),
    )
    sample = candidates.filter("draws > 0").select(
        "lang", F.explode(windows).alias("window")
    )
    return (
        sample.orderBy(F.xxhash64("window"), "lang")
        .limit(settings.sample_windows)
        .toArrow()
    )
