"""Two lightweight classifiers, each trained from one aggregation so that reruns are deterministic."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, min_by, struct

from tableshift.operators.joins import join_dimension

_NEWTON_STEPS = 50
_RIDGE = 0.1

# Votes are integers so that their sums do not depend on summation order.
FULL_VOTE_WEIGHT = 1_000_000


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over named feature columns."""

    weights: dict[str, float]
    bias: float

    def score(self) -> Column:
        """Return the predicted probability for each row."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


def quantize_feature(feature: Column) -> Column:
    """Round a feature in [0, 1] to the nearest 0.1, as ``fit_logistic`` expects."""
    return F.round(feature.cast("double"), 1)


def fit_logistic(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticModel:
    """Fit a ridge logistic regression of a boolean label on a few ``quantize_feature`` columns.

    Spark counts the examples for each combination of feature values in one pass. These counts are
    sufficient statistics, and there are at most ``11 ** len(feature_cols)`` combinations.
    """
    counts_df = training_df.groupBy(*feature_cols).agg(count_if(label_col), count("*"))
    stats = np.array(sorted(counts_df.collect()), dtype=float).reshape(
        -1, len(feature_cols) + 2
    )
    design_matrix = np.column_stack([stats[:, :-2], np.ones(len(stats))])
    positives, totals = stats[:, -2], stats[:, -1]
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (positives - totals * probs) - _RIDGE * weights
        hessian = (design_matrix.T * totals * probs * (1 - probs)) @ design_matrix
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        # Cap the Newton step to avoid overshooting when the classes are nearly separable.
        weights += step / max(1, np.abs(step).max())
    return LogisticModel(
        dict(zip(feature_cols, weights.tolist()[:-1], strict=True)), weights.item(-1)
    )


def learn_cues(observations: DataFrame) -> DataFrame:
    """Learn the most frequent label for each cue from rows of ``cue``, ``label`` and ``times``.

    ``trust`` is the fraction of the cue's occurrences with that label, smoothed to discount rare
    cues. Keeping one row per cue means that a cue shared by many labels adds no extra cost.
    """
    label_counts = observations.groupBy("cue", "label").agg(
        F.sum("times").alias("times")
    )
    return label_counts.groupBy("cue").agg(
        _argmax("label", by="times"),
        (F.max("times") / (F.sum("times") + 0.5)).alias("trust"),
    )


def tally_votes(observations: DataFrame, cues: DataFrame, voter_col: str) -> DataFrame:
    """Sum ``votes`` per voter and label, from rows of ``voter_col``, ``cue`` and ``weight``."""
    matched = join_dimension(observations, cues, "cue", "inner", spread=voter_col)
    vote = F.round(col("weight") * F.pow("trust", lit(2)) * FULL_VOTE_WEIGHT).cast(
        "bigint"
    )
    return matched.groupBy(voter_col, "label").agg(F.sum(vote).alias("votes"))


def select_winning_labels(
    votes: DataFrame, voter_col: str, smoothing: float
) -> DataFrame:
    """Return each voter's top ``label``, with its share of the votes as ``confidence``.

    ``smoothing`` adds that many full votes to the denominator, which discounts sparse evidence.
    """
    totals = votes.groupBy(voter_col, "label").agg(F.sum("votes").alias("votes"))
    confidence = F.max("votes") / (F.sum("votes") + smoothing * FULL_VOTE_WEIGHT)
    return totals.groupBy(voter_col).agg(
        _argmax("label", by="votes"), confidence.alias("confidence")
    )


def _argmax(column: str, by: str) -> Column:
    """Return the value of ``column`` with the highest ``by``, breaking ties by lowest value."""
    return min_by(column, struct(-col(by), column)).alias(column)
