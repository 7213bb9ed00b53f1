"""Convert reply trees into training conversations with a loss mask. Runs entirely in the JVM.

The template is one ``<turn role="ROLE">TEXT</turn>`` and a newline per message. Roles and texts
are escaped to prevent turn injection, and ``parse_turns`` restores them exactly.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.joins import join_by_id
from shoptrail.operators.frames import union_all
from shoptrail.operators.sequences import Sequences
from shoptrail.operators.skew import find_hot_keys
from shoptrail.storage.scratch import materialize

TURN_START = '<turn role="'
ROLE_END = '">'
TURN_END = "</turn>\n"
# Reserved characters and their escapes. The ampersand is escaped first and unescaped last.
TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ('"', "&quot;"))

_PAGE_CHARS = 512


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert flat (conv_id, turn, role, text) rows to trees, linking each turn to the previous.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role, then text. Consecutive turn numbers are reused as message ids, so only conversations with
    gaps, ties or nulls are sorted. Very large conversations are sorted in slices.
    """
    turn = F.col("turn").cast("long").alias("turn")
    turns = turns.select(
        "conv_id", turn, _null_to_empty("role"), _null_to_empty("text")
    )
    is_consecutive = F.expr(
        "count(DISTINCT turn) = count(*) AND try_subtract(max(turn), min(turn)) <=> count(*) - 1"
    )
    conv_flags = turns.groupBy("conv_id").agg(is_consecutive.alias("counts_up"))
    irregular_ids = materialize(conv_flags.where("NOT counts_up").select("conv_id"))

    messages = turns.withColumn("message_id", F.col("turn"))
    if not irregular_ids.isEmpty():
        irregular_turns = join_by_id(turns, irregular_ids, "left_semi", "conv_id")
        irregular_turns = irregular_turns.withColumn("is_last", F.isnull("turn"))
        sequences = Sequences.of(
            irregular_turns, ["conv_id"], ["is_last", "turn", "role", "text"]
        )
        renumbered = materialize(
            sequences.position("message_id").rows().select(messages.columns)
        )
        messages = join_by_id(messages, irregular_ids, "left_anti", "conv_id").union(
            renumbered
        )
    return messages.selectExpr(
        "conv_id",
        "message_id",
        "try_subtract(message_id, 1) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def format_reply_trees(
    messages: DataFrame, max_branches: int | None = 1, target_role: str = "assistant"
) -> DataFrame:
    """Format the top ``max_branches`` paths of each conversation, or all paths if None.

    ``messages`` has (conv_id, message_id, parent_id, role, text, score). The result has (conv_id,
    branch, score, formatted, loss_mask), where the mask lists the zero-based (start, length) span,
    in code points, of each ``target_role`` text.

    Null roles and texts become empty strings. Duplicate message ids keep the first row ordered by
    parent, score, role and text. See ``best_paths`` for how paths are found and ranked.

    Paths are computed without the texts, which are then shuffled once, by conversation. Trees too
    large for one task are partitioned by message instead. ``messages`` is scanned several times.
    """
    messages = messages.select(
        "conv_id",
        "message_id",
        "parent_id",
        "score",
        _null_to_empty("role"),
        _null_to_empty("text"),
    )
    path_nodes = materialize(best_paths(messages, max_branches))
    hot_keys = find_hot_keys(messages, "conv_id")
    (path_nodes, hot_path_nodes), (messages, hot_messages) = hot_keys.split(
        path_nodes
    ), hot_keys.split(messages)
    parts = [_look_up_by_conversation(path_nodes, messages)]
    if hot_keys:
        deduplicated = _deduplicate_messages(hot_messages, "role", "text")
        parts.append(_join_message(hot_path_nodes, "message_id", deduplicated))
    return union_all(_format_paths(part, target_role) for part in parts)


def best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return (conv_id, branch, score, position, message_id) along the top root-to-leaf paths.

    Paths are ranked within each conversation by mean message score, treating null as 0. Ties are
    broken by longer path, then smaller leaf id. A message with a null or missing parent is a root.
    Messages with a null id or a cycle in their ancestry are excluded. Conversation ids are compared
    with null-safe equality.

    Ancestors are resolved by pointer doubling, so depth d takes log2(d) self-joins up and as many
    down, and only the selected paths are expanded. The join key is the individual message, so a
    large tree is distributed across all tasks, and adaptive query execution handles the skew from
    messages with many replies.
    """
    edges = materialize(
        _deduplicate_messages(messages).selectExpr(
            "conv_id",
            "message_id",
            "parent_id AS ancestor",
            "1L AS depth",
            "coalesce(double(score), 0) AS total",
        )
    )
    resolved, jump_tables = _resolve_ancestors(edges)

    parents = edges.selectExpr(
        "conv_id AS parent_conv", "ancestor AS parent"
    ).distinct()
    leaves = resolved.join(
        parents, F.expr("conv_id <=> parent_conv AND message_id = parent"), "anti"
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("depth"), "message_id"
    )
    ranked_leaves = leaves.withColumn("score", F.expr("total / depth"))
    ranked_leaves = ranked_leaves.withColumn("branch", F.row_number().over(rank_window))
    if max_branches is not None:
        ranked_leaves = ranked_leaves.where(F.col("branch") <= max_branches)

    path_columns = ("conv_id", "branch", "score")
    path_nodes = ranked_leaves.selectExpr(
        *path_columns, "depth - 1 AS position", "message_id"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        node = F.struct("position", "message_id")
        ancestor = F.expr(
            f"struct(position - {2**level} AS position, found.ancestor AS message_id)"
        )
        path_nodes = _join_message(
            path_nodes,
            "message_id",
            jump_table.select("conv_id", "message_id", "ancestor"),
        )
        path_nodes = path_nodes.select(
            *path_columns, F.inline(F.array(node, ancestor))
        ).where("position >= 0")
    return path_nodes


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ROLE_END, 1)
        role = _unescape(F.substr(header, F.lit(len(TURN_START) + 1)), ROLE_ESCAPES)
        text = _unescape(
            F.substr(turn, F.length(header) + len(ROLE_END) + 1), TEXT_ESCAPES
        )
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract and unescape the text of each span in the loss mask."""

    def extract_span(pages: Column, span: Column) -> Column:
        first_page = F.floor(span["start"] / _PAGE_CHARS)
        offset = span["start"] % _PAGE_CHARS
        num_pages = F.ceil((offset + span["length"]) / _PAGE_CHARS)
        page_text = F.array_join(
            F.slice(pages, (first_page + 1).cast("int"), num_pages.cast("int")), ""
        )
        return _unescape(F.substr(page_text, offset + 1, span["length"]), TEXT_ESCAPES)

    # Indexing by code point scans from the start, so split the text into fixed-size pages once.
    wrapped_pages = F.array(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    )
    return F.transform(
        wrapped_pages,
        lambda pages: F.transform(loss_mask, partial(extract_span, pages)),
    )[0]


def _format_paths(path_nodes: DataFrame, target_role: str) -> DataFrame:
    """Render each node's ``found`` message, then build each path's text and loss mask."""
    header = F.concat(
        F.lit(TURN_START), _escape("found.role", ROLE_ESCAPES), F.lit(ROLE_END)
    )
    turns = path_nodes.select(
        "conv_id",
        "branch",
        "score",
        "position",
        header.alias("head"),
        _escape("found.text", TEXT_ESCAPES).alias("body"),
        (F.col("found.role") == target_role).alias("trained"),
    )

    body_length = F.length("body")
    path_window = Window.partitionBy("conv_id", "branch").orderBy("position")
    turn_end = F.sum(F.length("head") + body_length + len(TURN_END)).over(path_window)
    body_start = (turn_end - len(TURN_END) - body_length).cast("int")
    span = F.when(
        F.col("trained"),
        F.struct(body_start.alias("start"), body_length.alias("length")),
    )
    turn = F.struct("position", F.concat("head", "body", F.lit(TURN_END)).alias("text"))
    return (
        turns.withColumn("span", span)
        .groupBy("conv_id", "branch", "score")
        .agg(
            F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_mask"),
        )
    )


def _resolve_ancestors(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the messages that reach a root, with path depth and total score, and the jump tables.

    Jump table k maps a message to its ancestor 2 ** k levels up.
    """
    resolved = []
    jump_tables = []
    unresolved_count = None
    while True:
        resolved.append(edges.where("ancestor IS NULL"))
        unresolved = edges.where("ancestor IS NOT NULL")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        # If an iteration resolves nothing, every remaining message leads into a cycle.
        if unresolved_count in (0, previous_count):
            return union_all(resolved), jump_tables
        jump_tables.append(unresolved)
        edges = materialize(
            _join_message(
                unresolved, "ancestor", union_all([*resolved, unresolved])
            ).selectExpr(
                "conv_id",
                "message_id",
                "found.ancestor",
                "depth + coalesce(found.depth, 0) AS depth",
                "total + coalesce(found.total, 0) AS total",
            )
        )


def _join_message(df: DataFrame, id_column: str, messages: DataFrame) -> DataFrame:
    """Left join ``messages`` on conversation and ``id_column``, adding the struct ``found``."""
    message_struct = F.struct(*messages.drop("conv_id", "message_id").columns).alias(
        "found"
    )
    lookup = messages.select(
        F.col("conv_id").alias("_conv"),
        F.col("message_id").alias("_id"),
        message_struct,
    )
    join_condition = F.expr(f"conv_id <=> _conv AND {id_column} = _id")
    return df.join(lookup, join_condition, "left").drop("_conv", "_id")


def _look_up_by_conversation(path_nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Add each node's message as ``found``. Unlike a join, this partitions by conversation."""
    message_struct = F.struct("parent_id", "score", "role", "text").alias("found")
    combined = union_all(
        [path_nodes, messages.select("conv_id", "message_id", message_struct)]
    )
    message_window = Window.partitionBy("conv_id", "message_id").orderBy(
        F.asc_nulls_last("found")
    )
    first_message = F.first("found").over(
        message_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.repartition("conv_id")
        .withColumn("found", first_message)
        .where("position IS NOT NULL")
    )


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    min_record = F.min(F.struct("parent_id", "score", *columns)).alias("least")
    grouped = messages.where("message_id IS NOT NULL").groupBy("conv_id", "message_id")
    return grouped.agg(min_record).select("conv_id", "message_id", "least.*")


def _null_to_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def _escape(text: Column | str, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), escapes, text)


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(
        text, tuple((escaped, plain) for plain, escaped in reversed(escapes))
    )
