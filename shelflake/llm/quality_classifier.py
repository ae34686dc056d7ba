"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and an unlabelled corpus.

The corpus contains both high-quality (positive) and low-quality (negative) text. The negative risk is estimated by
treating the whole corpus as negative and subtracting the positive contribution. That estimate is clamped at zero to
prevent overfitting. See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017).

Each text is described by a few binned features, which map it to one *cell* of a fixed grid. The risk depends only on
the trusted and total document counts per cell. A single aggregation therefore covers the whole corpus without
sampling, and optimisation needs no further pass over the data.
"""

from dataclasses import dataclass
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.joins import join_group_aggregates
from shelflake.llm.corpus import texts
from shelflake.llm.quality_measures import (
    GRID_SHAPE,
    find_underrepresented_trigrams,
    text_cell,
)
from shelflake.session import materialize_to_scratch

# Maximum number of trusted documents sampled to find underrepresented trigrams. The weights are fit on all of them.
TRUSTED_SAMPLE_SIZE = 20_000

_STEPS = 600
_LEARNING_RATE = 0.05
# Variance of the Gaussian prior on the weights.
_WEIGHT_VARIANCE = 4.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _build_design_matrix(cells: np.ndarray) -> np.ndarray:
    """Encode cells as an intercept plus a cumulative indicator per bin edge, so that adjacent bins share evidence."""
    indicators = [
        bins[:, None] > np.arange(n_bins - 1)
        for bins, n_bins in zip(np.unravel_index(cells, GRID_SHAPE), GRID_SHAPE)
    ]
    return np.column_stack([np.ones(len(cells), bool), *indicators]).astype(np.float32)


def minimise_risk(
    design: np.ndarray, n_trusted: np.ndarray, n_corpus: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights by minimising the non-negative logistic risk with Adam. Counts are per row of ``design``."""
    positive_mass = prior * n_trusted / n_trusted.sum()
    negative_mass = n_corpus / n_corpus.sum() - positive_mass
    l2_penalty = np.r_[0, np.ones(design.shape[1] - 1)] / (
        _WEIGHT_VARIANCE * n_trusted.sum()
    )
    weights, moment1, moment2 = np.zeros((3, design.shape[1]))
    for step in range(1, _STEPS + 1):
        margins = design @ weights.astype(np.float32)
        margin_grads = positive_mass * (_sigmoid(margins) - 1)
        if negative_mass @ np.logaddexp(0, margins) > 0:
            margin_grads += negative_mass * _sigmoid(margins)
        gradient = margin_grads.astype(np.float32) @ design + l2_penalty * weights
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / _STEPS))
        weights = weights - lr * moment1 / (1 - 0.9**step) / (
            np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
        )
    return weights


def estimate_prior(
    margins: np.ndarray, n_trusted: np.ndarray, n_corpus: np.ndarray
) -> float:
    """Estimate the positive class prior from any margins that rank high-quality text higher.

    Above a threshold that only positives reach, the corpus fraction equals the prior times the trusted fraction;
    elsewhere it is larger. The ratio is evaluated at the threshold that minimises its upper confidence bound. See
    Garg et al., "Mixture Proportion Estimation and PU Learning" (NeurIPS 2021).
    """
    order = np.argsort(-margins, kind="stable")
    trusted_frac, corpus_frac = (
        np.cumsum(counts[order]) / counts.sum() for counts in (n_trusted, n_corpus)
    )
    error_bound = np.sqrt(2 / n_trusted.sum()) + np.sqrt(2 / n_corpus.sum())
    best_index = np.argmin(
        (corpus_frac + error_bound) / np.maximum(trusted_frac, 1e-12)
    )
    return min(float(corpus_frac[best_index] / trusted_frac[best_index]), 1.0)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier.

    ``prior`` is the estimated fraction of high-quality text, ``shunned`` is the mask of underrepresented trigram
    buckets, and ``weights`` holds the intercept followed by one coefficient per bin edge.
    """

    prior: float
    shunned: np.ndarray
    weights: np.ndarray

    def score(self, cell: Column | None = None) -> Column:
        """Return the probability that a row's text is high quality. Pass ``cell`` to avoid rereading the text."""
        cell = text_cell(self.shunned) if cell is None else cell
        intercept, *coefs = np.split(
            self.weights, np.cumsum([1, *(n_bins - 1 for n_bins in GRID_SHAPE[:-1])])
        )
        margin = F.lit(intercept.item())
        for axis, n_bins in enumerate(GRID_SHAPE):
            margin += F.lit([0.0, *np.cumsum(coefs[axis]).tolist()])[
                F.floor(cell / prod(GRID_SHAPE[axis + 1 :])) % n_bins
            ]
        return 1 / (1 + F.exp(-margin))


def _fit_model(
    docs: DataFrame, trusted: DataFrame, sample_size: int
) -> tuple[QualityModel, DataFrame]:
    """Return the fitted model and a DataFrame with the doc_id and cell of every row."""
    trusted_ids = (
        trusted.selectExpr("cast(doc_id AS long)", "true AS trusted")
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    trigram_mask = find_underrepresented_trigrams(docs, trusted_ids, sample_size)
    doc_cells = materialize_to_scratch(
        texts(docs).select("doc_id", text_cell(trigram_mask).alias("cell"))
    )
    counts = (
        join_group_aggregates(doc_cells, trusted_ids, ["doc_id"], "left")
        .groupBy("cell")
        .agg(F.count("trusted"), F.count("*"))
    )
    cells, n_trusted, n_corpus = (
        column.to_numpy() for column in counts.toArrow().sort_by("cell").columns
    )
    design = _build_design_matrix(cells)
    if not n_trusted.any():
        return QualityModel(0.5, trigram_mask, np.zeros(design.shape[1])), doc_cells
    # Even if the initial prior is too low, the margins rank the cells correctly, which is all prior estimation needs.
    prior = estimate_prior(
        design @ minimise_risk(design, n_trusted, n_corpus, 0.5), n_trusted, n_corpus
    )
    return (
        QualityModel(
            prior, trigram_mask, minimise_risk(design, n_trusted, n_corpus, prior)
        ),
        doc_cells,
    )


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_size: int = TRUSTED_SAMPLE_SIZE
) -> QualityModel:
    """Train on a corpus and the doc_ids of known high-quality documents in it, using two passes over the text.

    Duplicate doc_ids in ``trusted`` count once; null or unmatched ones are ignored. With no trusted documents,
    every text scores 0.5. At most one row per grid cell is collected to the driver.
    """
    return _fit_model(docs, trusted, sample_size)[0]


def score_documents(
    docs: DataFrame, trusted: DataFrame, sample_size: int = TRUSTED_SAMPLE_SIZE
) -> DataFrame:
    """Train on ``docs`` and score them, returning doc_id, score (0 to 1) and predicted (1 if score >= 0.5, else 0).

    Returns one row per input row, including duplicates. A score depends only on the full text, so identical texts
    get the same score. Null text is scored as an empty string.
    """
    model, doc_cells = _fit_model(docs, trusted, sample_size)
    scored = doc_cells.select("doc_id", model.score(F.col("cell")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that score at least 0.5, with all columns unchanged. Requires no shuffle."""
    return docs.filter(model.score() >= 0.5)
