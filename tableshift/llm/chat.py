"""Convert discussions whose messages quote each other into chat transcripts in reply order."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    format_string,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tableshift.llm.batches import map_text_slices
from tableshift.llm.quotes import strip_quotes, extract_passages
from tableshift.operators.components import connected_components
from tableshift.operators.joins import join_dimension, stage_for_size_estimate
from tableshift.sources.scratch import stage

CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
TURNS_PER_PART = 512
UNKNOWN_ROLE = "unknown"

_PASSAGES_SCHEMA = "array<struct<level: int, hash: bigint, chars: int>>"
# A link's penalty (``doubt``) is the reply's quote level. Turn-order links rank after every level.
_TURN_ORDER_PENALTY = 2**30
# A part is skewed if it has more than this many rows, or replies, per turn that it spans.
_MAX_ROWS_PER_TURN = 8


def format_conversations(
    messages: DataFrame,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    template: str = CHATML_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per thread, with its messages in reply order and quotations stripped.

    A message's parent is the earlier message in its conversation that it quotes most, at the
    outermost quote level with a match. If it quotes none, the parent may be inferred from nested
    quotations in later messages, and otherwise falls back to the previous turn. The first reply to
    a message continues its thread, and each further reply starts a new thread from that message.

    Each row has the conversation, ``thread_id``, ``part``, ``messages`` (turn, role, content),
    ``n_quoted`` (the number of messages linked by a quotation) and ``text`` (``template`` rendered
    with each role and content). Threads are split into parts at multiples of ``turns_per_part``, so
    no row or task holds all of a long conversation. A part contains only its own turns, so a thread
    that starts from a message in an earlier part also has a row there. Skewed parts, with many
    messages or replies per turn, are distributed by message instead, with the same result.

    A null text is treated as empty and a null role as ``unknown``. A message with a null turn forms
    its own thread, and messages with a null conversation form one conversation. Duplicate rows are
    counted once. Distinct messages in the same turn never reply to each other, and ties between
    them are broken by hash. Texts may have any length, other columns are ignored, and empty input
    produces empty output.
    """
    input_df = messages.select(
        col(conversation).alias("talk"),
        col(turn).cast("bigint").alias("turn"),
        coalesce(role, lit(UNKNOWN_ROLE)).alias("role"),
        coalesce(text, lit("")).alias("text"),
    )
    part_key = _part_key("turn", turns_per_part)
    skewed_parts = stage(_find_skewed_parts(input_df, "turn", turns_per_part))
    key_sql = "struct(turn, xxhash64(talk, '', turn, role, text) AS id, isnotnull(count) AS crowded)"
    part = expr(f"nvl(me.turn DIV {turns_per_part}, me.id)").alias("part")
    counted_df = join_dimension(
        input_df.select("*", part_key), skewed_parts, "stretch", spread=None
    )
    keyed_df = counted_df.withColumn("me", expr(key_sql)).select("*", part)

    passages = map_text_slices(_extract_passages_batch, "text", _PASSAGES_SCHEMA).alias(
        "passages"
    )
    replies = stage(
        _link_replies(stage(keyed_df.select("talk", "me", "part", passages)))
    )
    members = _assign_thread_members(replies, turns_per_part)
    members = members.select("*", part, _part_key("me.turn", turns_per_part))
    skewed_by_replies = _find_skewed_parts(
        replies.filter("NOT parent.crowded"), "parent.turn", turns_per_part
    )
    skewed_parts = stage(skewed_parts.union(skewed_by_replies))
    regular_dfs, skewed_dfs = (
        [
            join_dimension(df, skewed_parts, "stretch", how, spread=None)
            for df in (keyed_df, members)
        ]
        for how in ("left_anti", "left_semi")
    )
    threads = _collect_threads(_join_messages_by_part(*regular_dfs))
    if not skewed_parts.isEmpty():
        threads = threads.unionByName(
            _collect_threads(_join_messages_by_id(*skewed_dfs))
        )
    lines = transform(
        "messages", lambda msg: format_string(template, msg.role, msg.content)
    )
    return threads.select(
        col("talk").alias(conversation),
        "thread_id",
        expr(f"messages[0].turn DIV {turns_per_part} AS part"),
        "messages",
        "n_quoted",
        array_join(lines, "").alias("text"),
    )


def _part_key(turn_col: str, turns_per_part: int) -> Column:
    return expr(f"struct(talk, {turn_col} DIV {turns_per_part} AS part) AS stretch")


def _find_skewed_parts(df: DataFrame, turn_col: str, turns_per_part: int) -> DataFrame:
    """Return the key (``stretch``) and ``count`` of parts with too many rows by ``turn_col``."""
    part_counts = df.groupBy(_part_key(turn_col, turns_per_part)).count()
    return part_counts.filter(col("count") > _MAX_ROWS_PER_TURN * turns_per_part)


def _link_replies(parsed_df: DataFrame) -> DataFrame:
    """Return each distinct message with its lowest-penalty ``parent`` and a ``quoted`` flag."""
    candidates = _find_quoted_parents(parsed_df).unionByName(
        _find_previous_turns(parsed_df)
    )
    best = candidates.groupBy("talk", "me").agg(
        F.min(struct("doubt", "parent")).alias("best")
    )
    return best.select(
        "talk",
        "me",
        "best.parent",
        (col("best.doubt") < _TURN_ORDER_PENALTY).alias("quoted"),
    )


def _find_quoted_parents(parsed_df: DataFrame) -> DataFrame:
    """Join quoted passages to their source messages, and chain the best match of each level."""
    passages = parsed_df.select("talk", "me", inline("passages"))
    passages = passages.withColumn("hash", xxhash64("talk", "hash"))
    sources = (
        passages.filter("level = 0").groupBy("hash").agg(F.min("me").alias("parent"))
    )
    matched = join_dimension(
        passages.filter("level > 0"), sources, "hash", "inner", spread="me"
    )
    best_per_level = (
        matched.filter("parent.turn < me.turn")
        .groupBy("talk", "me", "level", "parent")
        .agg(F.sum("chars").alias("votes"))
        .repartition("talk", "me")
        .groupBy("talk", "me", "level")
        .agg(F.max(struct("votes", "parent"))["parent"].alias("parent"))
    )
    level_window = Window.partitionBy("talk", "me").orderBy("level")
    chained = best_per_level.select(
        "talk",
        coalesce(lag("parent").over(level_window), "me").alias("me"),
        lag("level", default=0).over(level_window).alias("doubt"),
        "parent",
    )
    return chained.filter("parent.turn < me.turn")


def _find_previous_turns(parsed_df: DataFrame) -> DataFrame:
    """Link each message to the last message of the previous turn.

    Only turns with multiple messages need a join.
    """
    turns = stage(_pair_consecutive_turns(parsed_df))
    turn_key = struct("talk", "me.turn").alias("moment")
    shared_turns = stage_for_size_estimate(
        turns.filter("shared").select(turn_key, "parent")
    )
    joined = join_dimension(
        parsed_df.select("talk", "me", turn_key),
        shared_turns,
        "moment",
        "inner",
        spread="me",
    )
    link_cols = "talk", "me", lit(_TURN_ORDER_PENALTY).alias("doubt"), "parent"
    return (
        turns.filter("NOT shared")
        .select(*link_cols)
        .unionByName(joined.select(*link_cols))
    )


def _pair_consecutive_turns(parsed_df: DataFrame) -> DataFrame:
    """Pair the last message of each turn with that of the previous turn.

    Each part's last message is carried over to the next part, so pairs can cross part boundaries.
    """
    turns = parsed_df.groupBy("talk", "part", "me.turn").agg(
        F.max("me").alias("me"), (F.min("me.id") != F.max("me.id")).alias("shared")
    )
    last_per_part = (
        parsed_df.filter("me.turn IS NOT NULL")
        .groupBy("talk", "part")
        .agg(F.max("me").alias("me"))
    )
    next_part = lead("part").over(Window.partitionBy("talk").orderBy("part"))
    carryover = last_per_part.withColumns(
        {"part": next_part, "lent": lit(True)}
    ).dropna(subset="part")
    parent = lag("me").over(Window.partitionBy("talk", "part").orderBy("me.turn"))
    combined = turns.drop("turn").unionByName(carryover, allowMissingColumns=True)
    return (
        combined.withColumn("parent", parent)
        .filter("lent IS NULL")
        .drop("part", "lent")
    )


def _assign_thread_members(replies: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each message to its own thread and to every thread that branches from it."""
    with_parent = replies.filter("parent IS NOT NULL")
    first_replies = with_parent.groupBy("talk", "parent").agg(F.min("me").alias("me"))
    partition_key = expr(f"if(me.crowded, me.id, me.turn DIV {turns_per_part})")
    by_part = first_replies.repartition("talk", partition_key)
    threads = connected_components(by_part.selectExpr("me.id AS reply", "parent.id"))
    with_roots = replies.join(threads, col("me.id") == col("node"), "left")
    thread_id = coalesce("root", "me.id").alias("thread_id")
    members = array(
        _member_struct(col("me"), col("quoted")), _member_struct(col("parent"))
    )
    return (
        with_roots.select("talk", thread_id, inline(members))
        .filter("me IS NOT NULL")
        .groupBy("talk", "me", "thread_id")
        .agg(F.max("quoted").alias("quoted"))
        .select("talk", "me", struct("thread_id", "quoted").alias("seat"))
    )


def _join_messages_by_part(keyed_df: DataFrame, members: DataFrame) -> DataFrame:
    """Attach messages to thread members in non-skewed parts.

    The result is partitioned by part, so collecting threads needs no further shuffle.
    """
    messages = _select_messages(keyed_df)
    members = members.drop("stretch")
    return (
        messages.unionByName(members, allowMissingColumns=True)
        .repartition("talk", "part")
        .groupBy("talk", "part", "me")
        .agg(F.max("message").alias("message"), collect_list("seat").alias("seats"))
        .select("talk", "part", "message", inline("seats"))
    )


def _join_messages_by_id(keyed_df: DataFrame, members: DataFrame) -> DataFrame:
    """Attach messages to thread members in skewed parts.

    In these parts, a single message may have any number of duplicates or replies.
    """
    join_key = struct("talk", "me").alias("name")
    messages = (
        _select_messages(keyed_df)
        .groupBy(join_key)
        .agg(F.max("message").alias("message"))
    )
    staged_members = stage(members.select("talk", "part", join_key, "seat.*"))
    return join_dimension(staged_members, messages, "name", "inner", spread="thread_id")


def _select_messages(keyed_df: DataFrame) -> DataFrame:
    content = map_text_slices(_strip_quotes_batch, "text", "string").alias("content")
    return keyed_df.select(
        "talk", "part", "me", struct("turn", "role", content).alias("message")
    )


def _collect_threads(thread_messages: DataFrame) -> DataFrame:
    """Collect messages into a sorted array per thread and part.

    A thread has at most one message per turn, so the part size bounds the array length.
    """
    return thread_messages.groupBy("talk", "part", "thread_id").agg(
        sort_array(collect_list("message")).alias("messages"),
        count_if("quoted").alias("n_quoted"),
    )


def _member_struct(message: Column, quoted: Column | bool = False) -> Column:
    return struct(message.alias("me"), lit(quoted).alias("quoted"))


def _extract_passages_batch(texts: pa.Array) -> list:
    return [extract_passages(text) for text in texts.to_pylist()]


def _strip_quotes_batch(texts: pa.Array) -> list[str]:
    return [strip_quotes(text) for text in texts.to_pylist()]
