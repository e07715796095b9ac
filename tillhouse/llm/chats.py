"""Reconstruct reply threads from the quotations in messages and format them as chats.

In email and forums a reply quotes its parent, with one ``>`` prefix for each level. Quoted passages are normalised,
hashed and joined to the message they first appeared in, which gives a reply tree. The tree is split into *threads*:
the first reply to a message continues its thread, and each later reply starts another. Only built-in Spark SQL is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import materialize_result
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.scratch import materialize

_MESSAGE_KEY_SQL = "unhex(md5(to_json(struct(conv_id, turn, role, text)))) AS message"
# Matches a quoted line, or an attribution line such as "On Monday, Sam wrote:".
_QUOTATION_PATTERN = r"(?md)^(?:[ \t]*>.*|.*wrote:[ \t\r]*(?=\n\s*>))\n?"
_NORMALISE_SQL = (
    r"trim(regexp_replace(lower({}), r'[\s\p{{Z}}]{{2,}}|[\s\p{{Z}}&&[^ ]]', ' '))"
)


def build_reply_threads(messages: DataFrame, part_size: int = 200) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into threads in reply order, stripping quotations.

    A message's parent is the earlier message in its conversation that it quotes at the shallowest level. Ties go to
    the most quoted message, then the latest. Matching ignores case, whitespace and line wrapping. If no quotation
    matches, the parent is the previous message.

    Each message appears once. An output row is one zero-based ``part``, of at most ``part_size`` messages, of
    the thread ``thread_id`` in ``conv_id``. It has ``n_messages``; ``messages``, each with ``turn``, ``role``,
    ``text``, ``reply_to`` (a turn) and ``quote_level`` (null if not linked by a quotation); and ``chat``, the
    messages wrapped in ChatML role markers. Markers inside a message are escaped to prevent role spoofing.

    Duplicate rows are removed, and distinct messages with the same turn are ordered by hash. Null turns sort
    first, null ids form one conversation, null text is treated as empty, and a null role becomes ``unknown``.
    """
    if part_size < 1:
        raise ValueError("a part holds at least one message")
    df = messages.selectExpr(
        "conv_id", "turn", "string(role) AS role", "string(text) AS text"
    )
    df = df.selectExpr("*", _MESSAGE_KEY_SQL).fillna({"role": "unknown", "text": ""})
    thread_positions = materialize_result(
        messages.sparkSession, lambda: _assign_thread_positions(df)
    )

    unquoted_text = F.btrim(
        F.regexp_replace("text", _QUOTATION_PATTERN, ""), F.lit(" \t\r\n")
    )
    threaded = (
        df.withColumn("text", unquoted_text)
        .dropDuplicates(["message"])
        .join(thread_positions, "message")
    )
    entry_sql = (
        "struct(position, struct(turn, role, text, reply_to, quote_level) AS message)"
    )
    thread_parts = threaded.groupBy(
        "conv_id", "thread_id", F.expr(f"position div {part_size} AS part")
    ).agg(
        F.count("*").alias("n_messages"),
        F.expr(f"sort_array(collect_list({entry_sql})).message AS messages"),
    )
    chatml_sql = r"'<|im_start|>' || replace(m.role || '\n' || m.text, '<|', '< |') || '<|im_end|>\n'"
    return thread_parts.withColumn(
        "chat", F.expr(f"array_join(transform(messages, m -> {chatml_sql}), '')")
    )


def _with_passages(df: DataFrame) -> DataFrame:
    """Replace the text with ``passages``: the quote ``level``, ``hash`` and ``size`` of each line and paragraph.

    A paragraph ends at a blank line or a change of level. Paragraph hashes match rewrapped quotations, and
    line hashes match truncated ones.
    """
    level_sql = r"regexp_count(regexp_extract(line, r'^[ \t>]*', 0), '>')"
    words_sql = _NORMALISE_SQL.format(r"regexp_replace(line, r'^[ \t>]+', '')")
    lines_sql = rf"transform(split(text, '\n'), line -> struct({level_sql} AS level, {words_sql} AS words)) AS lines"
    is_continuation_sql = "i > 0 AND line.level = lines[i - 1].level AND line.words <> '' AND NOT endswith(line.words, 'wrote:')"
    delimited_lines_sql = rf"transform(lines, (line, i) -> IF({is_continuation_sql}, ' ', '\n' || line.level || ' ') || line.words)"
    paragraph_sql = "struct(int(substring_index(p, ' ', 1)) AS level, trim(substr(p, instr(p, ' '))) AS words)"
    paragraphs_sql = rf"transform(split(substr(array_join({delimited_lines_sql}, ''), 2), '\n'), p -> {paragraph_sql})"
    hashed_passage_sql = (
        "struct(p.level AS level, xxhash64(p.words) AS hash, length(p.words) AS size)"
    )
    passages_sql = f"transform(filter(concat(lines, {paragraphs_sql}), p -> p.words <> ''), p -> {hashed_passage_sql}) AS passages"
    key_columns = "conv_id", "turn", "message"
    return df.selectExpr(*key_columns, lines_sql).selectExpr(*key_columns, passages_sql)


def _assign_thread_positions(df: DataFrame) -> DataFrame:
    """Return the ``thread_id``, ``position`` in the thread, ``reply_to`` and ``quote_level`` of each ``message``."""
    parsed = materialize(_with_passages(df).dropDuplicates(["message"]))
    numbered = with_row_number(parsed, "id", ["conv_id", "turn", "message"])
    # Wrap the conversation id in a struct to make the join key null-safe.
    numbered = materialize(numbered.withColumn("conversation", F.struct("conv_id")))

    previous = numbered.selectExpr(
        "id + 1 AS id", "conversation AS conversation_before"
    )
    # Give each root message a unique dummy parent to avoid skew: null keys would all land in one partition.
    parent_sql = "coalesce(quoted, IF(conversation = conversation_before, id - 1, -id)) AS parent"
    linked = numbered.join(_find_quoted_messages(numbered), "id", "left").join(
        previous, "id", "left"
    )
    replies = materialize(linked.selectExpr("id", "message", "quote_level", parent_sql))

    first_replies = replies.groupBy("parent").agg(F.min("id").alias("first_reply"))
    parents = first_replies.join(
        numbered.selectExpr("id AS parent", "turn AS reply_to"), "parent"
    )
    replies = materialize(lookup_join(replies, parents, "parent", "left"))
    chains = _resolve_chain_roots(
        replies.selectExpr("id", "IF(id = first_reply, parent, id) AS head")
    )
    return replies.join(chains, "id").selectExpr(
        "message", "head AS thread_id", "position", "reply_to", "quote_level"
    )


def _find_quoted_messages(numbered: DataFrame) -> DataFrame:
    """Return the ``quoted`` parent and ``quote_level`` for each message ``id`` that quotes an earlier message."""
    passages = numbered.selectExpr("id", "conversation", "inline(passages)")
    originals = (
        passages.filter("level = 0")
        .groupBy("conversation", "hash")
        .agg(F.min("id").alias("quoted"))
    )
    matches = lookup_join(
        passages.filter("level > 0"), originals, ("conversation", "hash")
    ).filter("quoted < id")
    candidates = (
        matches.distinct()
        .groupBy("id", "level", "quoted")
        .agg(F.sum("size").alias("size"))
    )
    best_candidate = F.expr("max_by(quoted, struct(-level, size, quoted)) AS quoted")
    return candidates.groupBy("id").agg(
        best_candidate, F.min("level").alias("quote_level")
    )


def _resolve_chain_roots(links: DataFrame) -> DataFrame:
    """Follow ``head`` from each ``id`` to its chain's root (``head = id``), recording the distance as ``position``.

    Uses pointer jumping, so each pass doubles the distance covered. No two unresolved rows share a head, so the join
    has no hot keys and a chain of any length is distributed across the cluster.
    """
    df = materialize(
        links.selectExpr(
            "id", "head", "bigint(head <> id) AS position", "head = id AS arrived"
        )
    )
    while not (unresolved := df.filter("NOT arrived")).isEmpty():
        joined = unresolved.drop("arrived").join(
            df.toDF("head", "further", "distance", "arrived"), "head"
        )
        updated = joined.selectExpr(
            "id", "further AS head", "position + distance AS position", "arrived"
        )
        df = materialize(df.filter("arrived").union(updated))
    return df
