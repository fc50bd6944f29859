"""Supervised record linkage, trained on manual review labels and existing links."""

import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    struct,
    transform,
)

from tableshift.functions.names import normalize_name, initial_of, edit_similarity
from tableshift.functions.text import sorted_words
from tableshift.functions.times import timestamp_literal
from tableshift.operators.checks import aggregate_metrics, collect_metrics
from tableshift.operators.frames import repartition_across_cores
from tableshift.operators.joins import flag_parent_exists, join_dimension
from tableshift.operators.learning import (
    tally_votes,
    select_winning_labels,
    fit_logistic,
    learn_cues,
    quantize_feature,
)
from tableshift.plans import rules
from tableshift.plans.schema import DOCTORS, LIVE_CONSULTATIONS, NAME_REVIEWS
from tableshift.session import run_concurrently
from tableshift.sources.scan import scan_table, scan_tables
from tableshift.sources.scratch import stage
from tableshift.sources.store import Store, open_output

PAIR_SCORES = "pair_scores"
LINK_SUGGESTIONS = "link_suggestions"

_PAIR_FEATURES = ("best_word", "shorter_name", "longer_name", "initial_conflict")
_NAME_STOP_WORDS = (*rules.TITLES, rules.UNKNOWN_FIRST_NAME.upper())

# Maximum weight of each feature type. Word prefixes and suffixes tolerate mid-word typos.
_WHOLE_NAME = 3.0
_WORD_WITH_INITIAL = 1.0
_WORD = 1.0
_WORD_END = 0.3
_PATIENT_AND_WORD, _PATIENT = 5.0, 0.4
_VOTE_SMOOTHING = 0.5
_MIN_CONFIDENCE = 0.1

_log = logging.getLogger(__name__)


def learn_name_matcher(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: datetime = datetime(2026, 2, 1),
) -> DataFrame:
    """Train a classifier that predicts whether two names refer to the same doctor.

    Trains on pairs labeled before ``train_before`` and scores all remaining pairs. The model and
    its holdout accuracy on the later labels are logged and published with the scores.
    """
    store = open_output(spark, data_dir, out_dir)
    pairs = stage(
        add_pair_features(
            repartition_across_cores(
                scan_table(spark, data_dir, NAME_REVIEWS), "review_id"
            )
        )
    )
    is_training = isnotnull("same_doctor") & (
        col("reviewed_at") < timestamp_literal(train_before)
    )
    model = fit_logistic(pairs.filter(is_training), _PAIR_FEATURES, "same_doctor")
    inference_df = pairs.filter(~is_training.eqNullSafe(True))
    scored_df = inference_df.select(
        "review_id", "same_doctor", model.score().alias("score")
    )
    written_df = store.write(
        PAIR_SCORES, scored_df.withColumn("predicted", col("score") >= 0.5)
    )
    store.notes["model"] = asdict(model)
    _publish_accuracy(
        store, written_df.filter("same_doctor IS NOT NULL"), "predicted = same_doctor"
    )
    return written_df


def learn_doctor_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Learn to resolve names to doctor IDs from existing consultation links.

    Trains on linked consultations created before ``train_before`` and suggests a doctor for the
    remaining rows. Holdout accuracy on the later links is logged and published with the
    suggestions.
    """
    store = open_output(spark, data_dir, out_dir)
    consultations, doctors = scan_tables(spark, data_dir, LIVE_CONSULTATIONS, DOCTORS)
    flagged_df = flag_parent_exists(
        consultations.dropna(subset="doctor_name"), doctors, "doctor_id", "known"
    )
    is_training = col("known") & (col("created_at") < timestamp_literal(train_before))
    inference_df = flagged_df.filter(~is_training)
    suggestions = suggest_links(
        inference_df.select("id", "patient_id", "doctor_name"),
        flagged_df.filter(is_training),
        doctors,
    )
    joined_df = inference_df.select("id", "doctor_id", "known").join(
        suggestions, "id", "left"
    )
    written_df = store.write(
        LINK_SUGGESTIONS, joined_df.fillna(0.0, ["confidence"]), remarks=["known"]
    )
    _publish_accuracy(
        store, written_df.filter("known"), "suggested_doctor_id = doctor_id"
    )
    return written_df.drop("known")


def add_pair_features(pairs: DataFrame) -> DataFrame:
    """Add similarity features for ``name_a`` and ``name_b``, ignoring word order and case.

    Each word is scored against the most similar word in the other name. The features are the
    highest score overall, the lowest score for each name, and a flag for conflicting initials.
    """
    token_cols = {}
    for side in "ab":
        name = normalize_name(f"name_{side}")
        token_cols[f"words_{side}"] = sorted_words(name, rules.TITLES)
        token_cols[f"initial_{side}"] = initial_of(name)
    similarity_df = pairs.withColumns(token_cols).withColumns(
        {
            "fits_a": _best_word_similarities("a", "b"),
            "fits_b": _best_word_similarities("b", "a"),
        }
    )
    min_similarities = (array_min("fits_a"), array_min("fits_b"))
    raw_features = (
        array_max("fits_a"),
        greatest(*min_similarities),
        least(*min_similarities),
        _has_initial_conflict("a", "b") | _has_initial_conflict("b", "a"),
    )
    features = [
        coalesce(quantize_feature(value), lit(0.0)).alias(name)
        for name, value in zip(_PAIR_FEATURES, raw_features, strict=True)
    ]
    return similarity_df.select(*pairs.columns, *features)


def suggest_links(rows: DataFrame, linked: DataFrame, doctors: DataFrame) -> DataFrame:
    """Suggest a doctor for rows of ``id``, ``patient_id`` and ``doctor_name`` by weighted voting.

    Features include the full name, its words, and patient-word combinations, which disambiguate
    doctors with the same name. They are learned from ``linked`` rows and from the names in
    ``doctors``. Name features are computed once per distinct spelling.
    """
    labeled_df = linked.selectExpr("patient_id", "doctor_name", "doctor_id AS label")
    doctor_names = rules.format_plain_names(doctors).selectExpr(
        "doctor_name", "doctor_id AS label"
    )
    row_count = count("*").alias("times")
    name_counts = (
        labeled_df.drop("patient_id")
        .union(doctor_names)
        .groupBy("doctor_name", "label")
        .agg(row_count)
    )
    patient_counts = labeled_df.groupBy("patient_id", "doctor_name", "label").agg(
        row_count
    )

    def compute_name_votes() -> DataFrame:
        name_features = _extract_name_features(
            repartition_across_cores(
                rows.select("doctor_name").distinct(), "doctor_name"
            )
        )
        learned_features = stage(
            learn_cues(
                _extract_name_features(
                    repartition_across_cores(name_counts, "doctor_name", "label")
                )
            )
        )
        votes = tally_votes(name_features, learned_features, "doctor_name")
        vote_list = collect_list(struct("label", "votes")).alias("ballot")
        # The collected array is bounded: at most one entry per feature of the name.
        return stage(votes.groupBy("doctor_name").agg(vote_list))

    def compute_patient_votes() -> DataFrame:
        return tally_votes(
            _extract_patient_features(rows),
            stage(learn_cues(_extract_patient_features(patient_counts))),
            "id",
        )

    name_vote_lookup, patient_votes = run_concurrently(
        rows.sparkSession, compute_name_votes, compute_patient_votes
    )
    name_votes = join_dimension(rows, name_vote_lookup, "doctor_name", "inner").select(
        "id", inline("ballot")
    )
    predictions = select_winning_labels(
        name_votes.union(patient_votes), "id", _VOTE_SMOOTHING
    )
    confident_df = predictions.filter(col("confidence") >= _MIN_CONFIDENCE)
    return confident_df.withColumnRenamed("label", "suggested_doctor_id")


def _best_word_similarities(side: str, other: str) -> Column:
    def max_similarity(word: Column) -> Column:
        return array_max(
            transform(
                f"words_{other}", lambda candidate: edit_similarity(word, candidate)
            )
        )

    return transform(f"words_{side}", max_similarity)


def _has_initial_conflict(side: str, other: str) -> Column:
    """Check whether this side's initial conflicts with the other side's first name or initial."""
    unmatched_initials = (
        f"transform(array_except(words_{other}, words_{side}), word -> left(word, 1))"
    )
    candidate_initials = (
        f"array_compact(array_append({unmatched_initials}, initial_{other}))"
    )
    return expr(
        f"size({candidate_initials}) > 0 AND NOT array_contains({candidate_initials}, initial_{side})"
    )


def _extract_name_features(rows: DataFrame) -> DataFrame:
    initial_sql = "coalesce(initial, left(get(array_remove(words, word), 0), 1))"
    return _explode_weighted_features(
        rows,
        ("if(place = 0, concat_ws(' ', words, initial), NULL)", _WHOLE_NAME),
        (f"{initial_sql} || ' ' || word", _WORD_WITH_INITIAL),
        ("word", _WORD),
        ("left(word, 6)", _WORD_END),
        ("right(word, 6)", _WORD_END),
    )


def _extract_patient_features(rows: DataFrame) -> DataFrame:
    return _explode_weighted_features(
        rows,
        ("CAST(patient_id AS string) || ' ' || word", _PATIENT_AND_WORD),
        ("if(nvl(place, 0) = 0, CAST(patient_id AS string), NULL)", _PATIENT),
    )


def _explode_weighted_features(
    rows: DataFrame, *feature_specs: tuple[str, float]
) -> DataFrame:
    """Explode the input to one row per non-null feature, adding ``cue`` and ``weight`` columns.

    Each spec pairs a nullable SQL string expression with a weight. The expression is evaluated
    per ``word`` and can also reference its position (``place``) and the name's ``words`` and
    ``initial``.
    """
    name = normalize_name("doctor_name")
    token_cols = {
        "words": sorted_words(name, _NAME_STOP_WORDS),
        "initial": initial_of(name),
    }
    tokenized_df = rows.withColumns(token_cols).select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    feature_structs = ", ".join(
        f"struct('{index}:' || {feature_sql} AS cue, {weight}D AS weight)"
        for index, (feature_sql, weight) in enumerate(feature_specs)
    )
    return tokenized_df.selectExpr(
        *rows.columns, f"inline(array({feature_structs}))"
    ).filter("cue IS NOT NULL")


def _publish_accuracy(store: Store, holdout_df: DataFrame, is_correct_sql: str) -> None:
    metrics = collect_metrics(
        aggregate_metrics(
            holdout_df, rows=count("*"), right=count_if(expr(is_correct_sql))
        )
    )
    accuracy = metrics["right"] / metrics["rows"] if metrics["rows"] else None
    _log.info(
        "%d of %d held-back rows are predicted correctly",
        metrics["right"],
        metrics["rows"],
    )
    store.publish(held_back_rows=metrics["rows"], accuracy=accuracy)
