"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on word-level labels, taken from annotated spans when provided. Otherwise they are derived
from document labels by weak supervision: a word or stem that occurs, or repeats, in toxic documents far more
often than chance is a cue, and cues in toxic documents are labelled toxic. Forward-backward marginals then give
each text's toxic spans, and a logistic function of their sum and sliding-window peak gives its score.

Cues are counted over all labelled documents. Only the final fit uses a bounded sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    greatest,
    lit,
    log,
    spark_partition_id,
    struct,
    xxhash64,
)

from barloom.llm.batches import (
    to_list_array,
    run_starts,
    splitmix64,
    sanitize_text,
    slice_texts,
    with_text_columns,
)
from barloom.llm.columns import attach
from barloom.llm.crf import LEXICAL_FEATURES, ChainTagger, Words
from barloom.scratch import temporary_tables

PEAK_WINDOW_WORDS = 200
# Texts begin to share an LSH band at a Jaccard similarity near (1 / bands) ** (1 / hashes), which is about 0.8.
_FAMILY_BANDS, _BAND_HASHES = 8, 8
# Multiples of this step sum without rounding error, so a text's score does not depend on other rows in its batch.
_QUANTISATION_STEP = 2.0**-20


@dataclass(frozen=True)
class FitSettings:
    """Training limits and cue selection thresholds.

    ``max_rows`` and ``max_chars`` cap the sample, with half of each budget per label. ``max_cues`` caps the
    lexicon. A cue needs more than a ``cue_precision`` fraction of its documents to be toxic, and a
    log-likelihood ratio of at least ``cue_evidence`` against the base rate.
    """

    max_rows: int = 4000
    max_chars: int = 5_000_000
    max_cues: int = 100_000
    cue_precision: float = 0.7
    cue_evidence: float = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size model holding the tagger's hashed feature weights and the document score weights."""

    tagger: ChainTagger
    score_weights: np.ndarray

    def judge(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's score and its spans of consecutive words with toxicity probability above 0.5."""
        words = Words.of(texts.to_pylist())
        marginals = self.tagger.marginals(words)
        log_odds = (_document_features(words, marginals) * self.score_weights).sum(
            axis=1
        )
        scores = _sigmoid(log_odds) * (np.diff(words.bounds) > 0)

        toxic_idx = np.flatnonzero(marginals > 0.5)
        doc_idx = words.documents[toxic_idx]
        span_starts = run_starts(toxic_idx - np.arange(len(toxic_idx)), doc_idx)
        spans = {
            "start": words.starts[toxic_idx[span_starts]].astype(np.int32),
            "end": np.maximum.reduceat(words.ends[toxic_idx], span_starts).astype(
                np.int32
            ),
            "probability": np.maximum.reduceat(marginals[toxic_idx], span_starts),
        }
        span_counts = np.bincount(doc_idx[span_starts], minlength=len(texts))
        return [
            pa.array(scores),
            to_list_array(span_counts, pa.record_batch(spans).to_struct_array()),
        ]


def fit_toxicity(
    labelled_df: DataFrame,
    settings: FitSettings = FitSettings(),
    spans: str | None = None,
) -> ToxicityModel:
    """Fit a model on ``(text, toxic)`` rows and, if given, the ``(start, end)`` annotations in column ``spans``.

    No other columns are read. Rows with a null label are skipped, and duplicates and near-duplicates with the
    same label count once. If there are no toxic rows, every score is near 0.
    """
    annotations = col(spans) if spans else lit(None)
    examples = labelled_df.where(col("toxic").isNotNull()).select(
        sanitize_text("text").alias("text"),
        col("toxic").cast("boolean").alias("toxic"),
        annotations.cast("array<struct<start int, end int>>").alias("spans"),
    )
    with temporary_tables(labelled_df.sparkSession) as materialise:
        examples = materialise(
            examples.withColumn("content", xxhash64(*examples.columns))
        )
        deduped_df = materialise(_deduplicate_by_band(examples))
        label_counts = dict(deduped_df.groupBy("toxic").count().collect())
        sample = (
            _filter_to_selected(
                examples, materialise(_balanced_sample(deduped_df, settings))
            )
            .dropDuplicates(["content"])
            .toArrow()
        )
        cues = (
            None
            if spans
            else _select_cues(
                _filter_to_selected(examples, deduped_df), label_counts, settings
            )
        )

    sample = sample.sort_by("content")
    words = Words.of(sample["text"].to_pylist())
    labels = np.array(sample["toxic"].to_pylist(), bool)
    if spans:
        word_labels = _span_mask(words, sample["spans"].to_pylist())
    else:
        word_labels = labels[words.documents] & np.isin(
            words.features[:LEXICAL_FEATURES], cues
        ).any(axis=0)
    tagger = ChainTagger.fit(words, word_labels)
    class_weights = [
        label_counts.get(label, 0) / max(np.count_nonzero(labels == label), 1)
        for label in (False, True)
    ]
    weights = (
        np.where(labels, class_weights[True], class_weights[False])
        * len(labels)
        / max(sum(label_counts.values()), 1)
    )
    return ToxicityModel(
        tagger,
        _fit_logistic_regression(
            _document_features(words, tagger.marginals(words)), labels, weights
        ),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``toxic_spans``: ``(start, end, probability)``. No shuffle is needed.

    Both depend only on the row's full text. A text that is null or has no words scores 0.
    """
    schema = "score double, toxic_spans array<struct<start int, end int, probability double>>"
    return with_text_columns(docs, text_col, schema, lambda: model.judge)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input columns."""
    wrapped_df = docs.select(col(text_col).alias("text"), struct("*").alias("row"))
    return (
        with_toxicity(wrapped_df, model).where(col("score") < threshold).select("row.*")
    )


def _deduplicate_by_band(df: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash band value, so a heavily duplicated text's words do not all become cues."""
    hashed_df = with_text_columns(
        df, "text", "family array<long>", lambda: _minhash_bands
    )
    texts = hashed_df.groupBy(
        "content", "toxic", "family", char_length("text").alias("chars")
    )
    texts = texts.agg(count("*").alias("copies"))
    for band in range(_FAMILY_BANDS):
        representative = F.min(struct(*texts.columns)).alias("first")
        texts = (
            texts.groupBy("toxic", col("family")[band])
            .agg(representative)
            .select("first.*")
        )
    return texts.drop("family")


def _minhash_bands(texts: pa.Array) -> list[pa.Array]:
    """Compute each text's MinHash band digests over its four-word shingles."""
    words = Words.of(texts.to_pylist())
    shingles = words.features[0] + words.features[-1]
    doc_idx = words.documents
    has_words = np.diff(words.bounds) > 0
    shingles[:-2] += np.where(doc_idx[2:] == doc_idx[:-2], splitmix64(shingles[2:]), 0)
    digests = np.zeros((len(texts), _FAMILY_BANDS), np.uint64)
    starts = words.bounds[:-1][has_words]
    for seed in range(_FAMILY_BANDS * _BAND_HASHES):
        band = seed // _BAND_HASHES
        min_hashes = np.minimum.reduceat(splitmix64(shingles + seed), starts)
        digests[has_words, band] = splitmix64(digests[has_words, band] ^ min_hashes)
    return [
        to_list_array(
            np.full(len(texts), _FAMILY_BANDS), digests.ravel().view(np.int64)
        )
    ]


def _balanced_sample(deduped_df: DataFrame, settings: FitSettings) -> DataFrame:
    def sample_class(label_filter: Column) -> DataFrame:
        eligible_df = deduped_df.where(
            label_filter & (col("chars") <= settings.max_chars // 2)
        )
        sampled_df = eligible_df.orderBy("content").limit(settings.max_rows // 2)
        cumulative_chars = F.sum("chars").over(
            Window.partitionBy("toxic").orderBy("content")
        )
        return sampled_df.withColumn("so_far", cumulative_chars).where(
            col("so_far") <= settings.max_chars // 2
        )

    return sample_class(col("toxic")).union(sample_class(~col("toxic")))


def _filter_to_selected(df: DataFrame, selected_df: DataFrame) -> DataFrame:
    joined_df = attach(
        df,
        col("content"),
        selected_df.select("content", "copies"),
        spread_by=spark_partition_id(),
    )
    return joined_df.where(col("copies").isNotNull())


def _select_cues(
    df: DataFrame, label_counts: dict[bool, int], settings: FitSettings
) -> np.ndarray:
    """Return the hashes of words and stems whose presence or repetition predicts a toxic document.

    The repetition test catches an insult spelled like a harmless word that clean texts use occasionally.
    """
    df = df.select("text", "toxic", "copies")
    feature_counts = df.mapInArrow(
        _count_features, "feature long, least int, toxic double, seen double"
    )
    sums = (F.round(F.sum(name)).alias(name) for name in ("toxic", "seen"))
    feature_counts = feature_counts.groupBy("feature", "least").agg(*sums)
    toxic = col("toxic")
    clean = col("seen") - col("toxic")
    total = col("seen")
    base_rate = (label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2)
    llr = toxic * log(toxic / total / base_rate) + clean * log(
        greatest(clean, lit(1)) / total / (1 - base_rate)
    )
    is_cue = (toxic > max(settings.cue_precision, base_rate) * total) & (
        llr >= settings.cue_evidence
    )
    top_cues = (
        feature_counts.where(is_cue)
        .orderBy(llr.desc(), "feature")
        .limit(settings.max_cues)
    )
    return np.array([row.feature for row in top_cues.collect()], np.int64).view(
        np.uint64
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the total and toxic texts containing each feature at least once and at least twice.

    Rows are weighted by ``1 / copies``, so exact duplicates count once.
    """
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            words = Words.of(batch["text"][chunk].to_pylist())
            lexical = words.features[:LEXICAL_FEATURES].T
            features, feature_idx = np.unique(
                lexical[lexical != 0], return_inverse=True
            )
            doc_idx = np.repeat(words.documents, np.count_nonzero(lexical, axis=1))
            pairs, term_counts = np.unique(
                doc_idx * len(features) + feature_idx, return_counts=True
            )
            row_weights = 1 / batch["copies"][chunk].to_numpy()
            for min_count in (1, 2):
                doc_idx, feature_idx = np.divmod(
                    pairs[term_counts >= min_count], max(len(features), 1)
                )
                toxic, total = (
                    np.bincount(feature_idx, weights[doc_idx], len(features)).astype(
                        float
                    )
                    for weights in (
                        row_weights * batch["toxic"][chunk].to_numpy(False),
                        row_weights,
                    )
                )
                keys = {
                    "feature": features.view(np.int64),
                    "least": np.full(len(features), min_count, np.int32),
                }
                yield pa.record_batch({**keys, "toxic": toxic, "seen": total}).filter(
                    total > 0
                )


def _span_mask(words: Words, annotations: list[list[dict] | None]) -> np.ndarray:
    mask = np.zeros(len(words.starts), bool)
    for doc_start, doc_end, spans in zip(words.bounds, words.bounds[1:], annotations):
        starts = words.starts[doc_start:doc_end]
        ends = words.ends[doc_start:doc_end]
        for span in spans or ():
            if span and None not in span.values():
                mask[doc_start:doc_end] |= (starts < span["end"]) & (
                    ends > span["start"]
                )
    return mask


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return each text's features: an intercept, and ``log1p`` of its total and peak toxic word counts.

    The peak is the maximum over windows of ``PEAK_WINDOW_WORDS`` words. Each word contributes its squared
    marginal; otherwise small per-word probabilities would add up to a false positive on a long text.
    """
    prefix_sums = np.append(
        0, np.cumsum(np.rint(marginals**2 / _QUANTISATION_STEP) * _QUANTISATION_STEP)
    )
    doc_idx = words.documents
    window_ends = np.minimum(
        np.arange(len(marginals)) + PEAK_WINDOW_WORDS, words.bounds[1:][doc_idx]
    )
    peaks = np.zeros(len(words.bounds) - 1)
    np.maximum.at(peaks, doc_idx, prefix_sums[window_ends] - prefix_sums[:-1])
    return np.column_stack(
        [
            np.ones_like(peaks),
            np.log1p(np.diff(prefix_sums[words.bounds])),
            np.log1p(peaks),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 0.1
) -> np.ndarray:
    """Fit a weighted, L2-regularised logistic regression using Newton's method."""
    prior = np.zeros(features.shape[1])
    prior[0] = math.log(0.01)
    coefs = np.zeros_like(prior)
    for _ in range(50):
        scores = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (scores - labels)) + penalty * (
            coefs - prior
        )
        hessian = features.T * (
            weights * scores * (1 - scores)
        ) @ features + penalty * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())
    return coefs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
