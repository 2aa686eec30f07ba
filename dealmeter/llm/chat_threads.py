"""Thread conversations by their quoted replies and render them with a chat template.

A reply often quotes its parent, in lines that start with one ``>`` per level of nesting. The quoted
passages are normalised, hashed and joined to the earliest message that contains them. That turns a
conversation into a tree, which is traversed depth first and rendered without the quotes.

No step collects more than one part of a conversation in a task, however long it is. Linking and
ordering shuffle only hashes and numbers. Message text is shuffled once, by output part; multi-part
conversations need one extra shuffle to assign each message to its part.
Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmeter.functions.evaluation import evaluate_once
from dealmeter.llm.corpus import text_or_empty
from dealmeter.relational.joins import lookup_join, skew_join
from dealmeter.scratch import materialize

_QUOTE_PREFIX = r"^[ \t]*+>[> \t]*+"
_FENCED_CODE = r"^```(?s:.*?)^```"
_ATTRIBUTION = r"^[^\n>]{0,200}+(?<=wrote:|wrote:\r)\n++"
# Group 1 is fenced code, where ">" is not a quote marker. Group 2 is a block of quoted lines.
_CODE_OR_QUOTE = (
    rf"(?md)({_FENCED_CODE})|(?:{_ATTRIBUTION})?((?:{_QUOTE_PREFIX}[^\n]*+\n?)++)"
)
_SENTENCE_BREAK = r"(?<=[.!?])\s+|\n\s*\n"
_MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text")
_THREAD_COLUMNS = ("position", "quoted_turn", "quote_depth")


def thread_messages(turns: DataFrame, part_messages: int = 128) -> DataFrame:
    """Link and order the messages (``conv_id``, ``turn``, ``role``, ``text``) of conversations.

    A message's parent is the earlier message that it quotes at the shallowest level. Ties are
    broken by longest quoted length, then by latest message. Without such a quote, the parent is the
    previous message. Reply order is a depth-first pre-order traversal, with siblings visited
    earliest first.

    Returns one row per message: ``conv_id``, ``position`` (zero-based, in reply order), ``turn``,
    ``role``, ``text`` (without quotes and their "... wrote:" lines), ``quoted_turn`` (the parent's
    turn, if linked by a quote), ``quote_depth`` (maximum nesting level) and ``part``
    (zero-based; a new part starts every ``part_messages`` messages).

    Identical rows are deduplicated. Ties in ``turn`` are broken by message digest, and null turns
    sort first. Null text becomes an empty string, a null role becomes ``unknown``, and rows with a
    null ``conv_id`` form one conversation. Empty input returns an empty result.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be positive")
    messages = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
        F.struct("conv_id").alias("conversation"),
    )
    to_thread = materialize(_find_conversations_to_thread(messages, part_messages))
    threads = _build_thread_structure(skew_join(messages, to_thread, "conversation"))
    threads = materialize(
        threads.withColumn("part", F.floor(F.col("position") / part_messages))
    )
    texts = _assign_parts(messages, to_thread.where("is_long"), threads)

    # Attach thread metadata with a union and groupBy; a join would shuffle the text on another key.
    partition_cols = ["conv_id", "part"]
    order_cols = ["turn", "digest"]
    merged = (
        texts.unionByName(threads, allowMissingColumns=True)
        .repartition(*partition_cols)
        .withColumn("digest", F.coalesce("digest", _message_digest()))
        .groupBy(*partition_cols, *order_cols)
        .agg(*(F.max(name).alias(name) for name in ("role", "text", *_THREAD_COLUMNS)))
    )
    turn_index = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
        - 1
    )
    return merged.select(
        "conv_id",
        F.coalesce("position", turn_index).alias("position"),
        "turn",
        "role",
        F.btrim(_strip_quotes(), F.lit("\r\n")).alias("text"),
        "quoted_turn",
        F.coalesce("quote_depth", F.lit(0)).alias("quote_depth"),
        "part",
    )


def render_conversations(
    messages: DataFrame, template: str = "<|im_start|>%s\n%s<|im_end|>\n"
) -> DataFrame:
    """Render the result of ``thread_messages``, filling ``template`` with each role and text.

    Returns one row per part, so that no row has to hold all of a long conversation: ``conv_id``,
    ``part``, ``n_messages``, ``n_quoting``, ``n_linked``, ``turns`` (comma-separated, in reply
    order) and ``text``.
    """
    rendered = F.format_string(template, "role", "text")
    entry = F.struct(
        "position", F.col("turn").cast("string").alias("turn"), rendered.alias("text")
    )
    parts = messages.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("quote_depth") > 0).alias("n_quoting"),
        F.count("quoted_turn").alias("n_linked"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    output_cols = {
        "turns": F.array_join("entries.turn", ",", ""),
        "text": F.array_join("entries.text", ""),
    }
    return parts.withColumns(output_cols).drop("entries")


def _message_digest() -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*_MESSAGE_COLUMNS)), 256))


def _find_conversations_to_thread(messages: DataFrame, part_messages: int) -> DataFrame:
    """Find conversations that are long or have quotes. The rest are one part in turn order."""
    text = F.col("text")
    conversations = messages.groupBy("conversation").agg(
        (F.count("*") > part_messages).alias("is_long"),
        F.bool_or(text.contains(">") & text.rlike(f"(?md){_QUOTE_PREFIX}")).alias(
            "has_marks"
        ),
    )
    return conversations.where(F.col("is_long") | F.col("has_marks"))


def _build_thread_structure(messages: DataFrame) -> DataFrame:
    """Return each distinct message's quote link and position in reply order, without its text."""
    index = _build_message_index(messages)
    links = materialize(_find_quote_links(index))
    return (
        index.join(links, "number", "left")
        .join(_compute_reply_order(index, links), "number", "left")
        .withColumn(
            "position", F.coalesce("position", F.col("number") - F.col("first"))
        )
        .select("conversation.conv_id", "turn", "digest", *_THREAD_COLUMNS)
    )


def _assign_parts(
    messages: DataFrame, long_convs: DataFrame, threads: DataFrame
) -> DataFrame:
    """Add ``part``, looked up in ``threads`` for long conversations and 0 for all others."""
    single_part = skew_join(messages, long_convs, "conversation", "left_anti")
    multi_part = (
        skew_join(messages, long_convs, "conversation", "left_semi")
        .withColumn("digest", _message_digest())
        .dropDuplicates(["digest"])
        .join(threads.select("digest", "part"), "digest")
    )
    return multi_part.select(*_MESSAGE_COLUMNS, "part").union(
        single_part.select(*_MESSAGE_COLUMNS, F.lit(0))
    )


def _strip_quotes() -> Column:
    text = F.col("text")
    return F.when(
        text.contains(">"), F.regexp_replace(text, _CODE_OR_QUOTE, "$1")
    ).otherwise(text)


def _extract_passages(text: Column) -> Column:
    """Extract the distinct lines and sentences, normalised to lower-case letters and digits.

    Sentences still match after an email client has rewrapped the lines.
    """
    lowered = F.lower(text)
    passages = F.array_union(F.split(lowered, "\n"), F.split(lowered, _SENTENCE_BREAK))
    normalised = F.transform(
        passages, lambda x: F.regexp_replace(x, r"[^\p{L}\p{N}]+", "")
    )
    return F.array_remove(F.array_distinct(normalised), "")


def _extract_quoted_lines() -> Column:
    """Extract each quoted line's ``level`` and ``text``. An empty level-0 line ends a block."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX, "").alias("text"),
        )

    blocks = F.when(
        F.col("text").contains(">"),
        F.regexp_extract_all("text", F.lit(_CODE_OR_QUOTE), 2),
    )
    return F.transform(F.split(F.concat_ws("\n", blocks), "\n"), parse_line)


def _extract_quoted_passages(lines: Column) -> Column:
    """Extract the ``level``, hash (as ``passage``) and ``length`` of each quoted passage."""

    def extract_at_level(level: Column) -> Column:
        texts = F.transform(
            lines, lambda line: F.when(line["level"] == level, line["text"])
        )
        return F.transform(
            _extract_passages(F.array_join(texts, "\n", "")),
            lambda x: F.struct(
                level.alias("level"),
                F.xxhash64(x).alias("passage"),
                F.length(x).alias("length"),
            ),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.array_distinct(lines["level"]), 0), extract_at_level
        )
    )


def _build_message_index(messages: DataFrame) -> DataFrame:
    """Number the distinct messages globally by conversation and turn, dropping their text.

    ``said`` and ``quoted`` hold the hashed unquoted and quoted passages where ``has_marks`` is set.
    ``first``, the number of a conversation's first message, is the conversation's join key.
    """
    unquoted_hashes = F.transform(
        _extract_passages(_strip_quotes()), lambda x: F.xxhash64(x)
    )
    parsed = messages.withColumn(
        "lines", evaluate_once(_extract_quoted_lines())
    ).select(
        "conversation",
        "turn",
        _message_digest().alias("digest"),
        F.when(F.col("has_marks"), unquoted_hashes).alias("said"),
        _extract_quoted_passages(F.col("lines")).alias("quoted"),
        F.array_max("lines.level").alias("quote_depth"),
    )
    numbered = _add_global_index(
        parsed.dropDuplicates(["digest"]), ["conversation", "turn", "digest"], "number"
    )
    conversation_stats = numbered.groupBy("conversation").agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )
    return materialize(lookup_join(numbered, conversation_stats, "conversation"))


def _add_global_index(
    df: DataFrame, order_cols: list[str], index_col: str
) -> DataFrame:
    """Add a zero-based global row index ordered by ``order_cols``, using one range shuffle."""
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # There is one row per shuffle partition here, which bounds the window and the broadcast.
    partitions = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last")
    )
    offset = F.sum("_rows").over(Window.orderBy("_range")) - 1 - F.col("_last")
    with_offsets = sorted_df.join(
        F.broadcast(partitions.select("_range", offset.alias("_shift"))), "_range"
    )
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(index_col)
    )


def _find_quote_links(index: DataFrame) -> DataFrame:
    """Link each quoting message (``number``) to its parent (``original``, ``quoted_turn``)."""
    quotes = index.select("first", "number", F.inline("quoted"))
    originals = (
        index.select("first", "number", F.explode("said").alias("passage"))
        .groupBy("first", "passage")
        .agg(F.min("number").alias("original"))
    )
    best_matches = (
        skew_join(quotes, originals, ["first", "passage"])
        .where(F.col("original") < F.col("number"))
        .groupBy("number", "original", "level")
        .agg(F.sum("length").alias("length"))
        .groupBy("number")
        .agg(
            F.max_by("original", F.struct(-F.col("level"), "length", "original")).alias(
                "original"
            )
        )
    )
    return skew_join(
        best_matches,
        index.select("number", "turn").toDF("original", "quoted_turn"),
        "original",
    )


def _compute_reply_order(index: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the depth-first ``position`` of each ``number`` in branching conversations.

    An Euler tour enters and exits each message once, and each successor is derived from the
    message's first child, next sibling and parent. Pointer jumping then counts the entry steps
    remaining from each step, in a logarithmic number of joins regardless of the tree's shape.
    """
    number, first = F.col("number"), F.col("first")
    branching = index.join(
        links.where(F.col("original") < number - 1), "number"
    ).select("first")
    parent = F.when(number > first, F.coalesce("original", number - 1))
    tree = materialize(
        skew_join(index, branching.distinct(), "first", "left_semi")
        .join(links, "number", "left")
        .select("number", "size", parent.alias("parent"))
    )
    if tree.isEmpty():
        return tree.select("number", F.col("size").alias("position"))

    steps = materialize(_build_euler_tour(tree))
    while not (active_steps := steps.where(F.col("next").isNotNull())).isEmpty():
        updated_steps = active_steps.join(
            steps.toDF("next", "beyond", "more"), "next"
        ).select(
            "step",
            F.col("beyond").alias("next"),
            (F.col("entries") + F.col("more")).alias("entries"),
        )
        steps = materialize(updated_steps.union(steps.where(F.col("next").isNull())))
    entry_steps = tree.withColumn("step", 2 * number).join(steps, "step")
    return entry_steps.select(
        "number", (F.col("size") - F.col("entries")).alias("position")
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list: ``step`` 2n enters message n and 2n + 1 exits it."""
    children = tree.where(F.col("parent").isNotNull()).select("parent", "number")
    first_children = (
        children.groupBy("parent").agg(F.min("number")).toDF("number", "reply")
    )
    ranked = _add_global_index(children, ["parent", "number"], "rank")
    next_siblings = ranked.select(
        "parent", F.col("number").alias("sibling"), (F.col("rank") - 1).alias("rank")
    )
    siblings = ranked.join(next_siblings, ["parent", "rank"]).select(
        "number", "sibling"
    )
    nodes = tree.join(first_children, "number", "left").join(siblings, "number", "left")
    entry_step = 2 * F.col("number")
    exit_step = 2 * F.col("number") + 1
    after_entry = F.coalesce(2 * F.col("reply"), exit_step)
    after_exit = F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1)
    steps = F.stack(
        F.lit(2), entry_step, after_entry, F.lit(1), exit_step, after_exit, F.lit(0)
    )
    return nodes.select(steps.alias("step", "next", "entries")).withColumn(
        "entries", F.col("entries").cast("long")
    )
