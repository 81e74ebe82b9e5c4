"""Language identification by multinomial naive Bayes over hashed character n-grams.

Tasks count n-grams per language, Spark aggregates the counts, and the resulting log-probability
matrix is broadcast. A block of texts is then scored by multiplying its sparse count matrix by the
log-probability matrix.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    pmod,
    xxhash64,
)

from floorstream.functions import ColumnOrName
from floorstream.llm.arrays import mix64
from floorstream.llm.texts import iter_blocks, apply_blockwise, sanitize_text
from floorstream.llm.words import lowercase_code_points

UNDETERMINED = "und"
MAX_ORDER = 4
# Maximum number of 4-byte cells in the broadcast matrix. More languages means fewer buckets each.
MAX_CELLS = 1 << 24
MIN_BUCKETS = 1 << 10
# Above this misfit, a text's n-grams are on average over 12 times less likely than the baseline.
MAX_MISFIT = 2.5
# Smooth the misfit with this many baseline n-grams, so one rare word can't get a short text rejected.
_NGRAM_PRIOR_COUNT = 100
_WINDOW_SIZE = 32_768


class LanguageModel:
    """A classifier holding log priors and n-gram log-probabilities for each language.

    Languages are in alphabetical order. ``baselines`` holds each language's mean log-likelihood
    per n-gram on its own training texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        languages: list[str],
        priors: np.ndarray,
        matrix: np.ndarray,
        baselines: np.ndarray,
    ):
        self.languages = languages
        self._priors = priors
        self._usual = baselines
        self._matrix = spark.sparkContext.broadcast(matrix)

    def identify(self, text: ColumnOrName = "text") -> Column:
        """Predict the language as a struct of ``lang_pred``, its posterior ``score`` and ``misfit``.

        The score only compares the trained languages. The misfit detects out-of-distribution text:
        it measures how far the log-likelihood per n-gram falls below the language's baseline.

        The full text is scored, and ties go to the first language. A text that is null or has no
        letters gets ``und`` with score 0, as does every text if the model has no languages.
        """
        schema = "lang_pred string, score double, misfit double"
        return apply_blockwise(self._identify, sanitize_text(text), schema)

    def _identify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        misfits = np.zeros(len(texts))
        if self.languages:
            has_letter = [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            totals, n_ngrams = (
                values[has_letter] for values in self._log_likelihoods(texts)
            )
            # Each character appears in n-grams of every order, so rescale to count its evidence once.
            joint = self._priors + totals / MAX_ORDER
            best = joint.argmax(axis=1)
            labels[has_letter] = np.array(self.languages, object)[best]
            scores[has_letter] = 1 / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            deviations = (
                n_ngrams * self._usual[best] - totals[np.arange(len(best)), best]
            )
            misfits[has_letter] = deviations / (n_ngrams + _NGRAM_PRIOR_COUNT)
        fields = [pa.array(labels, pa.string()), scores, misfits]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "misfit"])

    def _log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log-likelihoods and its n-gram count."""
        matrix = self._matrix.value
        totals = np.zeros((len(texts), len(matrix)))
        n_ngrams = np.zeros(len(texts))
        for rows, buckets, counts in ngram_counts(texts, matrix.shape[1]):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            n_ngrams[rows[starts]] += np.add.reduceat(counts, starts)
            for language, weights in enumerate(matrix):
                totals[rows[starts], language] += np.add.reduceat(
                    weights[buckets] * counts, starts
                )
        return totals, n_ngrams


def train_language_model(
    examples: DataFrame,
    examples_per_language: int = 20_000,
    buckets: int = 1 << 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the ``text`` of rows with a non-null ``lang``.

    Priors use all rows, while n-gram counts use each language's distinct texts, so a heavily
    duplicated text neither inflates the sample nor dominates the counts. Languages with more than
    ``examples_per_language`` texts are downsampled by hash to about that many. ``smoothing`` is
    added to every count.
    """
    labelled = examples.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    max_languages = MAX_CELLS // MIN_BUCKETS
    aggregates = count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    stats = (
        labelled.groupBy("lang")
        .agg(*aggregates)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(stats) > max_languages:
        raise ValueError(
            f"The examples have more than {max_languages} different languages."
        )
    shape = (len(stats), min(buckets, MAX_CELLS // max(len(stats), 1)))
    languages, counts = [row.lang for row in stats], np.full(shape, smoothing)
    if stats:
        fractions = [examples_per_language / row.texts for row in stats]
        sampling_plan = pa.table(
            {"lang": languages, "language": range(len(stats)), "share": fractions}
        )
        sample_key = pmod(xxhash64("text"), 1 << 40) / (1 << 40)
        cells = (
            labelled.join(
                broadcast(examples.sparkSession.createDataFrame(sampling_plan)), "lang"
            )
            .filter(sample_key < col("share"))
            .select("language", "text")
            .distinct()
            .mapInArrow(partial(_count_cells, shape=shape), "cell bigint, times bigint")
            .groupBy("cell")
            .agg(F.sum("times").alias("times"))
            .toArrow()
        )
        counts.flat[cells["cell"].to_numpy()] += cells["times"].to_numpy()
    baselines = np.array(
        [
            _leave_one_out_log_likelihood(lang_counts, smoothing)
            for lang_counts in counts
        ]
    )
    counts /= counts.sum(axis=1, keepdims=True)
    priors = np.log([row.rows for row in stats])
    matrix = np.log(counts, dtype=np.float32)
    return LanguageModel(examples.sparkSession, languages, priors, matrix, baselines)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row; see :meth:`LanguageModel.identify`.

    Predictions depend only on the text, so null and duplicate ids pass through. Other columns are
    ignored, and empty input produces empty output.
    """
    predictions = documents.select("doc_id", model.identify().alias("found"))
    return predictions.select("doc_id", "found.lang_pred", "found.score")


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    max_misfit: float = np.inf,
) -> DataFrame:
    """Filter to rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all trained languages. Set
    ``max_misfit``, for example to :data:`MAX_MISFIT`, to also drop gibberish and unseen languages.
    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(sanitize_text().rlike(r"\p{L}"))
    prediction = model.identify()
    is_allowed = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    is_confident = (prediction["score"] >= min_score) & (
        prediction["misfit"] <= max_misfit
    )
    return documents.filter(is_allowed & is_confident)


def ngram_counts(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the sparse count matrix in bounded ``(rows, buckets, counts)`` chunks, sorted by row.

    An n-gram spans at most one lowercased word and the boundary on either side of it.
    """
    symbols, offsets = lowercase_code_points(texts, "LM")
    symbols = np.pad(symbols, (0, MAX_ORDER))
    for start in range(0, offsets[-1], _WINDOW_SIZE):
        stop = min(start + _WINDOW_SIZE, offsets[-1])
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets.clip(start, stop)))
        hashes = np.zeros(stop - start, np.uint64)
        cells = []
        has_letter = np.zeros(stop - start, bool)
        within_word = np.ones(stop - start, bool)
        for shift in range(MAX_ORDER):
            next_symbols = symbols[start + shift : stop + shift]
            hashes = mix64(hashes + next_symbols + 1)
            has_letter |= next_symbols != 0
            cell = rows * buckets + ((hashes >> 32) * buckets >> 32).view(np.int64)
            cells.append(cell[has_letter & within_word])
            if shift:
                within_word &= next_symbols != 0
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        yield *np.divmod(cells, buckets), counts


def _leave_one_out_log_likelihood(smoothed: np.ndarray, smoothing: float) -> float:
    """Return the mean leave-one-out log-likelihood per n-gram, as an estimate for unseen text."""
    observed = smoothed[smoothed > smoothing]
    if not len(observed):
        return 0.0
    return np.average(
        np.log((observed - 1) / (smoothed.sum() - 1)), weights=observed - smoothing
    )


def _count_cells(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(shape, np.int64).ravel()
    for block in iter_blocks(batches):
        languages = block["language"].to_numpy()
        for rows, buckets, counts in ngram_counts(block["text"], shape[1]):
            np.add.at(totals, languages[rows] * shape[1] + buckets, counts)
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "times": totals[cells]})
