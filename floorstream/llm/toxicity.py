"""Detect toxic passages as the maximal-scoring segments of a text's term log-odds.

1. Score each term by its log-odds of occurring in toxic versus clean text, under a Dirichlet
   prior. Terms without a significant difference are pooled and share a slightly negative score.
2. Find all maximal segments of these scores in linear time (Ruzzo and Tompa 1999), so a short
   passage is detected regardless of the length of the surrounding text.
3. Compute a length-adjusted p-value for each segment from the extreme-value distribution of the
   highest segment score in clean text (Karlin and Altschul 1990).
4. Combine the p-values with Fisher's method and calibrate to a probability by logistic regression.

The distribution and the logistic regression are fitted on leave-one-out scores of the examples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    least,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from floorstream.functions import ColumnOrName
from floorstream.llm.arrays import lengths_to_offsets, parent_indices, sorted_distinct
from floorstream.llm.texts import (
    apply_blockwise,
    select_ids_and_texts,
    map_blocks,
    sanitize_text,
)
from floorstream.llm.words import Words, terms
from floorstream.storage.scratch import Workspace

THRESHOLD = 0.7
SIGNIFICANCE = 0.05
# Maximum number of individually scored terms in the broadcast model.
MAX_TERMS = 500_000
# A term is scored individually only if its odds ratio is above roughly 12 or below 1/12.
_MIN_LOG_ODDS = 2.5
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)
# Score table rows: one clean example held out, one toxic example held out, and all examples.
_WITHOUT_CLEAN, _WITHOUT_TOXIC, _WITH_ALL = range(3)


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model: ``rate * exp(-decay * (s - floor))`` segments per term score at least ``s``."""

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_terms: int) -> "ExtremeValueLaw":
        """Fit to clean segment scores, plus one pseudo-observation that assumes true log-odds."""
        count = len(scores) + 1
        excess = (scores - _MIN_LOG_ODDS).sum() + 1
        return cls(count / (n_terms + 1), count / excess, _MIN_LOG_ODDS)

    def surprise(self, scores: np.ndarray, n_terms: np.ndarray | int) -> np.ndarray:
        """Return the negative log p-value of each segment score for a clean text of this length."""
        log_expected = np.log(self.rate * n_terms) - self.decay * (scores - self.floor)
        exact = -np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30))))
        return np.maximum(exact, -log_expected)


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast term scores, the null distribution of segment scores, and logistic coefficients."""

    term_scores: Broadcast
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def assess(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of the text's toxicity probability (``score``) and toxic ``passages``.

        Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``.
        The whole text is scanned. Null or empty text gets the lowest score and no passages.
        """
        return apply_blockwise(
            self._assess, sanitize_text(text), from_arrow_type(_ASSESSMENT_TYPE)
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        words, assessments = terms(texts), []
        variants = np.full(len(texts), _WITH_ALL)
        for n_terms, first, last, scores in _iter_segments(
            words, self.term_scores.value, variants
        ):
            neg_log_p = self.law.surprise(scores, max(n_terms, 1))
            score = _logistic(self.intercept + self.slope * math.log1p(neg_log_p.sum()))
            passages = zip(
                words.starts[first], words.ends[last], scores, np.exp(-neg_log_p)
            )
            assessments.append(
                (score, [passage for passage in passages if passage[3] < SIGNIFICANCE])
            )
        return pa.array(assessments, _ASSESSMENT_TYPE)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    prior: float = 1.0,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` labels are sampled by a hash of the id. Null ids and labels are
    ignored. Examples are deduplicated by id and by text, and are toxic if any duplicate is labelled
    toxic. ``prior`` is the Dirichlet pseudo-count of each term. If either class has no examples,
    the model flags no text as toxic.
    """
    spark = documents.sparkSession
    any_toxic = F.max("toxic").alias("toxic")
    labelled = select_ids_and_texts(documents).join(
        broadcast(_sample_labels(labels, max_examples)), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id").agg(
        F.max("text").alias("text"), any_toxic
    )
    with Workspace(spark, "toxicity") as workspace:
        examples = workspace.table(deduplicated.groupBy("text").agg(any_toxic))
        term_scores = spark.sparkContext.broadcast(
            _fit_term_scores(examples, prior, workspace)
        )
        scanned = _scan_leave_one_out(examples, term_scores)
    is_toxic = scanned["toxic"].to_numpy()
    n_terms = scanned["n_terms"].to_numpy()
    scores = pc.list_flatten(scanned["scores"]).to_numpy()
    text_indices = parent_indices(
        lengths_to_offsets(pc.list_value_length(scanned["scores"]).to_numpy())
    )
    null_model = ExtremeValueLaw.fit(
        scores[~is_toxic[text_indices]], n_terms[~is_toxic].sum()
    )
    evidence = np.bincount(
        text_indices, null_model.surprise(scores, n_terms[text_indices]), len(scanned)
    )
    return ToxicityModel(
        term_scores, null_model, *_fit_logistic(np.log1p(evidence), is_toxic)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``passages`` per row; see :meth:`ToxicityModel.assess`.

    Scores depend only on the text, so identical texts score the same. Null and duplicate ids pass
    through, other columns are ignored, and empty input produces empty output.
    """
    return documents.select("doc_id", model.assess().alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return documents.where(model.assess()["score"] < threshold)


def maximal_segments(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first index, last index and sum of each maximal-scoring segment, left to right."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    # Each segment points to the nearest earlier one that starts at a lower prefix sum.
    segments: list[tuple[int, int, int]] = []
    for last in np.flatnonzero(scores > 0).tolist():
        first, prev = last, len(segments) - 1
        while True:
            while prev >= 0 and prefix_sums[segments[prev][0]] >= prefix_sums[first]:
                prev = segments[prev][2]
            if prev < 0 or prefix_sums[segments[prev][1] + 1] >= prefix_sums[last + 1]:
                break
            del segments[prev + 1 :]
            first, _, prev = segments.pop()
        segments.append((first, last, prev))
    firsts, lasts, _ = np.array(segments, np.int64).reshape(-1, 3).T
    return firsts, lasts, prefix_sums[lasts + 1] - prefix_sums[firsts]


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample_key = pmod(xxhash64("doc_id"), 1 << 40) / (1 << 40)
    # Downsample first so that tasks don't send ``limit`` rows each.
    sampled = valid_labels.where(sample_key < 2 * limit / max(valid_labels.count(), 1))
    return (
        sampled.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key)
        .limit(limit)
    )


def _scan_leave_one_out(examples: DataFrame, term_scores: Broadcast) -> pa.Table:
    """Collect each example's label, term count and leave-one-out segment scores."""

    def scan_block(block: pa.RecordBatch) -> pa.RecordBatch:
        variants = np.where(block["toxic"], _WITHOUT_TOXIC, _WITHOUT_CLEAN)
        n_terms, _, _, scores = zip(
            *_iter_segments(terms(block["text"]), term_scores.value, variants)
        )
        columns = [
            block["toxic"],
            pa.array(n_terms),
            pa.array(scores, pa.list_(pa.float64())),
        ]
        return pa.record_batch(columns, ["toxic", "n_terms", "scores"])

    schema = "toxic boolean, n_terms bigint, scores array<double>"
    return map_blocks(examples, scan_block, schema).toArrow()


def _fit_term_scores(
    examples: DataFrame, prior: float, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and a score table with one column per term.

    An extra final column holds the pooled score for out-of-vocabulary terms.
    """
    block_counts = map_blocks(
        examples, _count_terms, "term bigint, toxic bigint, clean bigint"
    )
    sums = [zeroifnull(F.sum(label)).alias(label) for label in ("toxic", "clean")]
    counts = workspace.table(block_counts.groupBy("term").agg(*sums))
    totals = counts.agg(*sums).first()
    if not all(totals):
        return np.zeros(0, np.int64), np.zeros((3, 1))
    toxic, clean = col("toxic"), col("clean")
    variants = [(toxic, clean - 1), (toxic - 1, clean), (toxic, clean)]
    scores = [
        _log_odds(*variant, totals.toxic / sum(totals), prior) for variant in variants
    ]
    vocabulary = (
        _with_comparison_counts(counts.withColumn("texts", toxic + clean))
        .where(isnotnull(coalesce(*scores)))
        .orderBy(desc("texts"), "term")
        .limit(MAX_TERMS)
        .select("*", array(*scores).alias("scores"))
        .toArrow()
        .sort_by("term")
    )
    term_scores = pc.list_flatten(vocabulary["scores"]).to_numpy().reshape(-1, 3).T
    toxic_terms = vocabulary.filter(term_scores[_WITH_ALL] > 0)
    remaining_mass = [
        1 - toxic_terms[label].to_numpy().sum() / (totals[label] + 1)
        for label in ("toxic", "clean")
    ]
    pooled = math.log(remaining_mass[0] / remaining_mass[1])
    score_table = np.pad(
        np.nan_to_num(term_scores, nan=pooled), [(0, 0), (0, 1)], constant_values=pooled
    )
    return vocabulary["term"].to_numpy(), score_table


def _with_comparison_counts(counts: DataFrame) -> DataFrame:
    """Add ``rivals``, the number of terms with an equal or higher document frequency (``texts``).

    The number of examples bounds the number of distinct frequencies, and so the window's size.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(desc("texts")))
    comparisons = (
        counts.groupBy("texts")
        .count()
        .select("texts", cumulative_count.alias("rivals"))
    )
    return counts.join(broadcast(comparisons), "texts")


def _count_terms(block: pa.RecordBatch) -> pa.RecordBatch:
    """Count document frequency per class, so repeats in one text can't make a term significant."""
    words = terms(block["text"])
    doc_terms = [
        sorted_distinct(words.hashes[start:stop])
        for start, stop in pairwise(words.offsets)
    ]
    is_toxic = np.repeat(np.asarray(block["toxic"]), list(map(len, doc_terms)))
    hashes, inverse, totals = np.unique(
        np.concatenate(doc_terms), return_inverse=True, return_counts=True
    )
    toxic = np.bincount(inverse[is_toxic], minlength=len(hashes))
    return pa.record_batch({"term": hashes, "toxic": toxic, "clean": totals - toxic})


def _log_odds(toxic: Column, clean: Column, toxic_share: float, prior: float) -> Column:
    """Return a term's log-odds, or null if small or insignificant after multiple-test correction.

    ``toxic_share`` is the fraction of all term counts from toxic texts. The prior is split in the
    same proportion.
    """

    def smoothed_log_count(count: Column, expected_share: float) -> Column:
        return log(count / expected_share + prior)

    def log_likelihood_ratio(count: Column, expected_share: float) -> Column:
        ratio = try_divide(count, (toxic + clean) * expected_share)
        return zeroifnull(count * log(ratio))

    log_odds = smoothed_log_count(toxic, toxic_share) - smoothed_log_count(
        clean, 1 - toxic_share
    )
    statistic = log_likelihood_ratio(toxic, toxic_share) + log_likelihood_ratio(
        clean, 1 - toxic_share
    )
    is_significant = statistic >= log("rivals")
    has_valid_counts = least(toxic, clean) >= 0
    return when(
        has_valid_counts & is_significant & (F.abs(log_odds) >= _MIN_LOG_ODDS), log_odds
    )


def _iter_segments(
    words: Words, term_scores: tuple[np.ndarray, np.ndarray], variants: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text's term count and its segments' first and last word indices and scores."""
    vocabulary, score_table = term_scores
    columns = (
        pc.index_in(words.hashes, pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    scores = score_table[variants[parent_indices(words.offsets)], columns]
    for start, stop in pairwise(words.offsets.tolist()):
        first, last, sums = maximal_segments(scores[start:stop])
        yield stop - start, start + first, start + last, sums


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method, with Platt's label smoothing to limit overfitting.

    Both are clamped so that zero evidence scores at most 0.5 and evidence never lowers a score.
    """
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    parameters, ridge = np.zeros(2), 0.01
    for _ in range(100):
        fitted = _logistic(inputs @ parameters)
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - fitted) - ridge * parameters
        )
        parameters += step / max(1, np.abs(step).max())
    return min(float(parameters[0]), 0.0), max(float(parameters[1]), 0.0)


def _logistic[T](value: T) -> T:
    return np.exp(-np.logaddexp(0, -value))
