"""Convert messages that quote each other into chat transcripts, without Python UDFs.

In email and forums, arrival order differs from dialogue order: people reply to older messages and
quote the one they are replying to. Quotes are resolved to their original messages and then
stripped, since they duplicate earlier content in the transcript.

A conversation that fits in one output part is shuffled once, and every step reuses that
partitioning. Longer conversations stay distributed across tasks and are linked on hashes and keys,
without their text. Both plans produce the same threads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    dense_rank,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    rank,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from centwise.llm.components import find_component_roots
from centwise.llm.quotations import hashed_sentences, strip_quoted_text
from centwise.llm.text import bind
from centwise.operators.grouped import GroupedRows
from centwise.operators.ordering import POSITION
from centwise.operators.skew import skew_aware_join
from centwise.sources.scratch import materialize

MESSAGES_PER_PART = 256
UNKNOWN_ROLE = "unknown"

# ChatML delimiters that wrap each message.
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"
_MESSAGE_KEY_COLUMNS = ["conversation", "message"]


def format_conversations(
    turns: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Split each conversation into threads in which every message replies to the previous one.

    A message's parent is the original it quotes, or the previous turn if there is none. The first
    reply to a message continues its thread, and each later reply starts a new thread.

    Quotes are matched by sentence, so both excerpts and full quotes are resolved. A sentence is
    attributed to the first message that contains it unquoted. If several messages are quoted, the
    original is chosen by shallowest quote level, then greatest quoted length, then latest arrival.

    The result has one row per ``conv_id``, ``thread`` and ``part``. Thread and part numbers start
    at 0 and increase in arrival order, with gaps. ``messages`` lists each ``turn``, ``role``,
    ``text`` (quotes stripped) and ``quoted_turn``, and ``text`` is their ChatML transcript.

    Every message appears once, untruncated; duplicate rows count as one message. Messages with the
    same turn are ordered by role and text hash, and null turns sort last. Null text becomes empty,
    a null role becomes ``unknown``, and a null ``conv_id`` is treated as a regular conversation.
    Quotes with no matching original are also stripped. Empty input produces an empty result.

    Args:
        turns: DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        messages_per_part: number of conversation messages after which a new part starts, which
            bounds the size of each output row.
    """
    if messages_per_part < 1:
        raise ValueError(f"a part needs at least one message, not {messages_per_part}")
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct("conv_id").alias("conversation")
    rows = turns.select(conversation_key, "conv_id", "turn", "role", "text")
    row_counts = rows.groupBy("conversation").count()
    long_conversations = materialize(
        row_counts.where(col("count") > messages_per_part), "long-conversations"
    )
    short_rows = skew_aware_join(rows, long_conversations, ["conversation"], "anti")
    parts = _parts(_thread_short_conversations(short_rows), messages_per_part)
    if long_conversations.isEmpty():
        return parts
    long_rows = skew_aware_join(rows, long_conversations, ["conversation"], "semi")
    return parts.unionByName(
        _parts(_thread_long_conversations(long_rows), messages_per_part)
    )


def _thread_short_conversations(rows: DataFrame) -> DataFrame:
    """Link and thread messages under one ``conv_id`` partitioning, reusing the input's if present.

    Quotes are matched to originals with a window over the sentence hash. This does the work of a
    sort-merge join without the two shuffles Spark would plan for one.
    """
    arrival_window = Window.partitionBy("conv_id").orderBy(*_arrival_sort_keys())
    message = struct(dense_rank().over(arrival_window).alias(POSITION), "turn", "role")
    is_duplicate = row_number().over(arrival_window) > rank().over(arrival_window)
    messages = rows.withColumns({"message": message, "is_copy": is_duplicate}).where(
        "NOT is_copy"
    )

    # Zipping attaches the message text to its first sentence only, so it is not duplicated.
    zipped = arrays_zip(hashed_sentences("text"), array(strip_quoted_text("text")))
    sentences = messages.select(
        "conv_id", "message", inline(zipped).alias("sentence", "text")
    )
    sentences = sentences.select("conv_id", "message", "sentence.*", "text")
    source_message = F.min(when(col("level") == 0, col("message")))
    matched = sentences.withColumn(
        "original", source_message.over(Window.partitionBy("conv_id", "hash"))
    )
    quotes_and_texts = matched.where(_quotes_earlier_message() | isnotnull("text"))
    linked = _resolve_quoted_messages(
        quotes_and_texts, ["conv_id", "message"], F.max("text").alias("text")
    )

    sorted_messages = sort_array(collect_list(struct("message", "original", "text")))
    conversations = linked.groupBy("conv_id").agg(
        bind(sorted_messages, _with_threads).alias("messages")
    )
    threaded = conversations.select("conv_id", inline("messages"))
    return threaded.withColumn(POSITION, col("message")[POSITION])


def _with_threads(messages: Column) -> Column:
    """Add a ``thread`` field to a conversation's messages, which must be in arrival order."""

    def get_parent_position(entry: Column, index: Column) -> Column:
        return coalesce(entry["original"][POSITION], index)

    def assign_threads(parents: Column) -> Column:
        def append_thread(acc: Column, parent_position: Column) -> Column:
            position = size(acc) + 1
            is_first_reply = (parent_position > 0) & (
                array_position(parents, parent_position) == position
            )
            run_no = size(array_compact(F.slice(messages["original"], 1, position)))
            thread = when(is_first_reply, get(acc, parent_position - 1)).otherwise(
                run_no
            )
            return concat(acc, array(thread))

        return aggregate(parents, array().cast("array<bigint>"), append_thread)

    threads = bind(transform(messages, get_parent_position), assign_threads)
    return zip_with(
        messages, threads, lambda entry, thread: entry.withField("thread", thread)
    )


def _thread_long_conversations(rows: DataFrame) -> DataFrame:
    """Link and thread messages with joins, so no task has to hold an entire conversation."""
    messages = rows.select(
        "conversation", struct(*_arrival_sort_keys()).alias("message"), "text"
    )
    sentences = messages.select(*_MESSAGE_KEY_COLUMNS, inline(hashed_sentences("text")))
    sentences = materialize(sentences, "sentences")
    unquoted_by_hash = sentences.where("level = 0").groupBy("conversation", "hash")
    originals = unquoted_by_hash.agg(F.min("message").alias("original"))
    matched = skew_aware_join(
        sentences.where("level > 0"), originals, ["conversation", "hash"]
    )
    links = _resolve_quoted_messages(matched, _MESSAGE_KEY_COLUMNS)
    threads = _assign_threads_by_run(
        messages.select(*_MESSAGE_KEY_COLUMNS)
        .distinct()
        .join(links, _MESSAGE_KEY_COLUMNS, "left")
    )
    texts = messages.withColumn("text", strip_quoted_text("text")).dropDuplicates(
        _MESSAGE_KEY_COLUMNS
    )
    return texts.join(threads, _MESSAGE_KEY_COLUMNS).withColumn(
        "conv_id", col("conversation.conv_id")
    )


def _assign_threads_by_run(linked: DataFrame) -> DataFrame:
    """Add each message's position within its conversation and its thread number.

    A run is a linked message plus the unlinked messages that follow it, and is never split across
    threads. Threads are therefore chains of runs, and conversations without quotes need no chaining.
    """
    is_run_start = isnotnull("original").cast("int")
    messages = materialize(linked.withColumn("opens", is_run_start), "messages")
    numbered = GroupedRows.of(messages, "conversation").with_positions(
        ["message"], run_no="opens"
    )
    run_key = struct("conversation", "run_no").alias("run")
    messages = materialize(
        numbered.select(*_MESSAGE_KEY_COLUMNS, "original", POSITION, run_key), "runs"
    )

    replies = messages.where(isnotnull("original")).groupBy("conversation", "original")
    run_ends = messages.groupBy("conversation", "run").agg(
        F.max("message").alias("original")
    )
    run_edges = replies.agg(F.min("run").alias("node")).join(
        run_ends, ["conversation", "original"]
    )
    root_runs = find_component_roots(run_edges.withColumnRenamed("run", "lower")).toDF(
        "run", "first_run"
    )
    threaded = skew_aware_join(messages, root_runs, ["run"], "left")
    return threaded.withColumn("thread", coalesce("first_run", "run")["run_no"])


def _arrival_sort_keys() -> list[Column]:
    """Return the keys that identify a conversation's messages and sort them in arrival order."""
    is_turn_null = isnull("turn")
    text_hash = xxhash64("text")
    return [
        is_turn_null.alias("late"),
        col("turn"),
        col("role"),
        text_hash.alias("content"),
    ]


def _quotes_earlier_message() -> Column:
    return (col("level") > 0) & (col("original") < col("message"))


def _resolve_quoted_messages(
    sentences: DataFrame, message: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per ``message`` key, with the ``original`` that best matches its quotes."""
    grouped = sentences.groupBy(*message, "original", "level")
    candidates = grouped.agg(F.sum("length").alias("length"), *extra_aggs).groupBy(
        *message
    )
    priority = when(
        _quotes_earlier_message(), struct(-col("level"), "length", "original")
    )
    return candidates.agg(F.max(priority)["original"].alias("original"), *extra_aggs)


def _parts(threaded: DataFrame, messages_per_part: int) -> DataFrame:
    entry = struct(
        col("message.turn").alias("turn"),
        coalesce("message.role", lit(UNKNOWN_ROLE)).alias("role"),
        "text",
        col("original.turn").alias("quoted_turn"),
    )
    part = floor((col(POSITION) - 1) / messages_per_part).alias("part")
    sorted_messages = sort_array(collect_list(struct(POSITION, entry.alias("entry"))))[
        "entry"
    ]
    parts = threaded.groupBy("conv_id", "thread", part).agg(
        count("original").alias("n_linked"), sorted_messages.alias("messages")
    )
    return parts.withColumn(
        "text", array_join(transform("messages", _format_chat_message), "")
    )


def _format_chat_message(message: Column) -> Column:
    content = concat_ws("\n", message["role"], message["text"])
    # Sanitize embedded ChatML delimiters so a message cannot inject another speaker's turn.
    sanitized = regexp_replace(content, r"<\|(im_start|im_end)\|>", "<$1>")
    return concat(lit(_OPEN), sanitized, lit(_CLOSE))
