"""Unsupervised entity resolution of free-text person names.

Each spelling is parsed into first name and surname. Rare variants are merged into the established
name they are a misspelling of. A surname alone, or with an initial, resolves to the matching person
whose full name occurs with the same ``witness`` (a context key, such as a patient). Each person is
assigned the best-formatted spelling as their canonical name.

A ``variant`` is a normalized name of the form ``SURNAME``, ``SURNAME,I`` or ``SURNAME,FIRST``. A
``person`` is the highest-ranked variant of a name and serves as the entity key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    isnull,
    length,
    levenshtein,
    lit,
    max_by,
    split_part,
    struct,
    substring,
    trim,
    upper,
    when,
)

from tableshift.functions.names import (
    capitalised,
    normalize_name,
    initial_of,
    split_name_parts,
    extract_person_names,
)
from tableshift.functions.text import fold_accents, sorted_words
from tableshift.operators.components import label_clusters
from tableshift.operators.frames import repartition_across_cores
from tableshift.operators.joins import join_dimension, stage_for_size_estimate
from tableshift.sources.scratch import stage

# Maximum edit distance for a typo. The higher limit applies if both variants share a witness.
_MAX_TYPO_EDITS = 2
_MAX_TYPO_EDITS_WITH_CONTEXT = 4
# Two edits leave one of three segments intact, so long variants are blocked on segments this long.
_SEGMENT_LENGTH = 16
# Each matching letter makes a chance match between two names less likely by this factor.
_FREQUENCY_RATIO_PER_EDIT = 3

_SURNAME_SQL = "split_part(variant, ',', 1)"
_FIRST_NAME_SQL = "split_part(variant, ',', 2)"
_IS_FULL_NAME_SQL = f"length({_FIRST_NAME_SQL}) > 1"
_SHORT_FORMS_SQL = (
    f"array({_SURNAME_SQL}, {_SURNAME_SQL} || ',' || left({_FIRST_NAME_SQL}, 1))"
)


def resolve_people(
    occurrences: DataFrame, titles: Sequence[str], roles: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Resolve (text, witness) rows and return the people and a mapping from each pair to them.

    People have a ``person`` key, ``first_name``, ``last_name``, ``spellings`` and ``uses``. The
    mapping has ``text``, ``witness`` and ``person``. ``titles`` are stripped from names, and names
    that contain one of the ``roles`` are ignored because they do not identify an individual.
    """
    pairs = stage(
        occurrences.toDF("text", "witness")
        .groupBy("text", "witness")
        .agg(_sum_uses(lit(1)))
    )
    names = stage(
        _infer_name_order(_split(pairs.groupBy("text").agg(_sum_uses()), titles, roles))
    )
    mentions = stage(_build_weighted_mentions(pairs, names))
    full_names = _merge_typo_variants(names, mentions)
    resolved = stage(_resolve_short_forms(mentions, full_names))
    return (
        _build_canonical_names(resolved, names),
        resolved.select("text", "witness", "person").distinct(),
    )


def _split(
    spellings: DataFrame, titles: Sequence[str], roles: Sequence[str]
) -> DataFrame:
    """Return one row per name in each text, split into its ``front`` and ``back`` as written.

    ``surname_first`` is set only if the order is unambiguous: the surname is the only part, the
    part before a comma, or the only part in uppercase.
    """
    extracted = repartition_across_cores(spellings, "text").withColumn(
        "name", explode(extract_person_names("text"))
    )
    people = extracted.filter(
        ~arrays_overlap(sorted_words(normalize_name("name")), lit(list(roles)))
    )
    tokenized = people.withColumn("parts", split_name_parts("name", titles)).filter(
        "size(parts) > 0"
    )
    split_names = tokenized.withColumns(
        {
            "front": expr(
                "nullif(array_join(slice(parts, 1, size(parts) - 1), ' '), '')"
            ),
            "back": element_at("parts", -1),
        }
    )
    front_is_upper, back_is_upper = (
        col(part) == upper(part) for part in ("front", "back")
    )
    surname_first = (
        when(isnull("front"), False)
        .when(col("name").contains(","), True)
        .when(front_is_upper != back_is_upper, front_is_upper)
    )
    return split_names.select(
        "text",
        "uses",
        "front",
        "back",
        fold_accents(trim("name")).alias("style"),
        initial_of(normalize_name("name")).alias("initial"),
        normalize_name("front").alias("front_key"),
        normalize_name("back").alias("back_key"),
        surname_first.alias("surname_first"),
    )


def _infer_name_order(split_names: DataFrame) -> DataFrame:
    """Infer first name and surname, consistently for both orderings of the same two words.

    The surname is the word that the unambiguous cases favour as a surname. Ties go to the word
    that appears last more often, then to the longer one.
    """
    split_names = stage(split_names)
    tokens = split_names.selectExpr(
        "stack(2, front_key, surname_first, -1, back_key, NOT surname_first, 1)"
        " AS (word, is_surname, place)"
    )
    majority_vote = "sign(count_if(is_surname) - count_if(NOT is_surname))"
    surname_score = expr(f"struct({majority_vote}, sum(place), length(word), word)")
    word_scores = stage_for_size_estimate(
        tokens.filter("word IS NOT NULL")
        .groupBy("word")
        .agg(surname_score.alias("leaning"))
    )
    for part in ("front", "back"):
        part_scores = word_scores.toDF(f"{part}_key", f"{part}_leaning")
        split_names = join_dimension(
            split_names, part_scores, f"{part}_key", spread="text"
        )
    should_swap = "coalesce(surname_first, front_leaning > back_leaning)"
    return split_names.selectExpr(
        "text",
        "uses",
        "style",
        f"if({should_swap}, front, back) AS last_name",
        f"coalesce(if({should_swap}, back, front), initial || '.') AS first_name",
        f"if({should_swap}, front_key || ',' || back_key,"
        " concat_ws(',', back_key, nvl(front_key, initial))) AS variant",
    )


def _build_weighted_mentions(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Return the variants of each (text, witness) pair with the witness's ``weight``.

    The weight is the inverse of the witness's spelling count, so a shared record is weak evidence.
    """
    # The collected set is bounded by the number of people named in a single text.
    variants_by_text = names.groupBy("text").agg(
        collect_set("variant").alias("variants")
    )
    weights = pairs.groupBy("witness").agg((1 / count("*")).alias("weight"))
    weighted = join_dimension(pairs, weights, "witness", spread="text")
    with_variants = join_dimension(
        weighted, variants_by_text, "text", "inner", spread="witness"
    )
    return with_variants.select(
        *pairs.columns, "weight", explode("variants").alias("variant")
    )


def _merge_typo_variants(names: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the ``person`` and ``uses`` of each ``variant`` that has a full first name.

    A typo rarely recurs in another formatting style, so variants are ranked (``standing``) by the
    number of styles their surname occurs in, then by their own style and use counts. A variant
    whose differing part occurs in only one style is linked to the closest higher-ranked variant,
    and the top-ranked variant of each cluster becomes its key. An edit distance above two requires
    shared witnesses whose total weight is sufficient for the number of matching letters.
    """
    style_count = count_distinct("style")
    with_surname = names.withColumn("surname", expr(_SURNAME_SQL))
    surname_counts = with_surname.groupBy("surname").agg(
        style_count.alias("surname_styles")
    )
    variant_counts = with_surname.filter(_IS_FULL_NAME_SQL).groupBy(
        "variant", "surname"
    )
    variant_counts = variant_counts.agg(style_count.alias("styles"), _sum_uses())
    rank = struct("surname_styles", "styles", "uses", "variant").alias("standing")
    variants = join_dimension(
        variant_counts, surname_counts, "surname", spread="variant"
    ).select("variant", rank)
    variants = stage(variants)

    blocking_keys = _spelling_blocking_keys(variants).union(
        _context_blocking_keys(mentions, variants)
    )
    blocks = blocking_keys.groupBy("sign").agg(
        F.max("standing").alias("rival"), count("*").alias("size")
    )
    candidates = join_dimension(
        blocking_keys,
        stage_for_size_estimate(blocks.filter("size > 1")),
        "sign",
        "inner",
        spread="variant",
    )
    same_surname = f"startswith(rival.variant, {_SURNAME_SQL} || ',')"
    has_single_style = (
        f"if({same_surname}, standing.styles, standing.surname_styles) = 1"
    )
    matching_letters = (
        f"length(split_part(rival.variant, ',', if({same_surname}, 2, 1))) - edits"
    )
    has_context_support = (
        f"log({_FREQUENCY_RATIO_PER_EDIT}, weight) + {matching_letters} >= 0"
    )
    typos = (
        candidates.filter(f"standing < rival AND {has_single_style}")
        .groupBy("variant", "rival")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "edits",
            levenshtein("variant", "rival.variant", _MAX_TYPO_EDITS_WITH_CONTEXT),
        )
        .filter(f"edits >= 0 AND (edits <= {_MAX_TYPO_EDITS} OR {has_context_support})")
    )
    edges = typos.groupBy("variant").agg(
        _best_by("rival", -col("edits"))["variant"].alias("name")
    )
    clustered = label_clusters(variants, "variant", edges, "cluster", spread="variant")
    representatives = clustered.groupBy("cluster").agg(
        F.max("standing")["variant"].alias("person")
    )
    with_person = join_dimension(clustered, representatives, "cluster", spread=None)
    return stage(with_person.select("variant", "person", "standing.uses"))


def _spelling_blocking_keys(variants: DataFrame) -> DataFrame:
    """Generate blocking keys that a variant shares with its typos, linear in its length.

    The keys are hashes of every single-character deletion. To cover two edits, short variants also
    emit two-character deletions from the surname, and long variants emit all their segments.
    """
    repartitioned = repartition_across_cores(variants, "variant").withColumn(
        "size", length("variant")
    )
    is_short = f"size <= {3 * _SEGMENT_LENGTH + _MAX_TYPO_EDITS}"
    second_cut_limit = (
        f"if({is_short} AND first_cut <= length({_SURNAME_SQL}), first_cut, 1)"
    )
    deletions = (
        repartitioned.withColumn("first_cut", expr("explode(sequence(1, size + 1))"))
        .withColumn("once", expr("overlay(variant, '', first_cut, 1)"))
        .withColumn("second_cut", expr(f"explode(sequence(0, {second_cut_limit} - 1))"))
        .withColumn(
            "rest", expr("if(second_cut = 0, once, overlay(once, '', second_cut, 1))")
        )
    )
    segments = (
        repartitioned.filter(col("size") >= 3 * _SEGMENT_LENGTH)
        .withColumn(
            "start", expr(f"explode(sequence(1, size - {_SEGMENT_LENGTH - 1}))")
        )
        .withColumn("rest", substring("variant", "start", _SEGMENT_LENGTH))
    )
    output_exprs = ("variant", "standing", "xxhash64(rest) AS sign", "0D AS weight")
    return deletions.selectExpr(*output_exprs).union(segments.selectExpr(*output_exprs))


def _context_blocking_keys(mentions: DataFrame, variants: DataFrame) -> DataFrame:
    """Generate blocking keys shared by variants with the same witness and one equal name part."""
    part_hashes = f"array(xxhash64(witness, {_SURNAME_SQL}), xxhash64(witness, {_FIRST_NAME_SQL}))"
    blocking_keys = mentions.filter(_IS_FULL_NAME_SQL).selectExpr(
        "variant", f"explode({part_hashes}) sign", "weight"
    )
    with_rank = join_dimension(
        blocking_keys, variants, "variant", "inner", spread="sign"
    )
    return with_rank.select("variant", "standing", "sign", "weight")


def _resolve_short_forms(mentions: DataFrame, full_names: DataFrame) -> DataFrame:
    """Add the resolved ``person`` to every mention.

    A short form resolves to the matching person mentioned most often with the same witness,
    falling back to the most mentioned overall. Without a match, it becomes a separate person.
    """
    short_forms_sql = f"explode({_SHORT_FORMS_SQL}) AS variant"
    candidates = full_names.selectExpr(short_forms_sql, "person", "uses").unionByName(
        full_names
    )
    global_matches = stage(_pick_most_mentioned(candidates, "variant"))
    with_default = join_dimension(mentions, global_matches, "variant", spread="witness")

    ambiguous = global_matches.filter("contenders > 1").select("variant")
    full_mentions = with_default.filter(_IS_FULL_NAME_SQL)
    full_mentions = full_mentions.selectExpr(
        short_forms_sql, "witness", "person", "uses"
    )
    full_mentions = join_dimension(
        full_mentions, ambiguous, "variant", "left_semi", spread="witness"
    )
    context_matches = _pick_most_mentioned(full_mentions, "variant", "witness")
    context_matches = context_matches.selectExpr(
        "variant", "witness", "person AS familiar"
    )
    joined = join_dimension(
        with_default, context_matches, ["variant", "witness"], spread=None
    )
    return joined.select(
        *mentions.columns, expr("coalesce(familiar, person, variant) AS person")
    )


def _pick_most_mentioned(candidates: DataFrame, *group_columns: str) -> DataFrame:
    mention_counts = candidates.groupBy(*group_columns, "person").agg(_sum_uses())
    top_person = _best_by("person", "uses").alias("person")
    return mention_counts.groupBy(*group_columns).agg(
        top_person, count("*").alias("contenders")
    )


def _build_canonical_names(resolved: DataFrame, names: DataFrame) -> DataFrame:
    """Pick each person's name parts, ranking by correct spelling, accents, mixed case and uses."""
    name_parts = names.groupBy("text", "variant").agg(
        F.max("first_name").alias("first_name"), F.max("last_name").alias("last_name")
    )
    use_counts = resolved.groupBy("person", "text", "variant").agg(_sum_uses())
    spellings = join_dimension(
        use_counts, name_parts, ["text", "variant"], spread="person"
    )

    def pick_best_spelling(part: str, position: int) -> Column:
        spelling = col(part)
        matches_key = normalize_name(spelling) == split_part(
            "person", lit(","), lit(position)
        )
        sort_keys = (
            matches_key,
            fold_accents(spelling) != spelling,
            spelling == capitalised(spelling),
            "uses",
        )
        return capitalised(_best_by(part, *sort_keys)).alias(part)

    return spellings.groupBy("person").agg(
        pick_best_spelling("first_name", 2),
        pick_best_spelling("last_name", 1),
        count("*").alias("spellings"),
        _sum_uses(),
    )


def _sum_uses(amount: Column | str = "uses") -> Column:
    return F.sum(amount).alias("uses")


def _best_by(column: str, *sort_keys: Column | str) -> Column:
    return max_by(column, struct(*sort_keys, column))
