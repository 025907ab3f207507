r"""Format conversations as training examples using built-in Spark functions.

Each assistant turn produces one example: all earlier turns as context, followed by the reply.
Only the reply is trainable. A turn is formatted as

    <|im_start|>role\ntext<|im_end|>\n

Text is escaped to prevent delimiter injection: wherever ``<`` is followed by zero or more
backslashes and ``|``, an extra backslash is inserted, which parsing removes. Roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from ordermart.operators.ordering import (
    GroupWindow,
    group_sum,
    group_row_number,
    running_sum,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_EXAMPLES_PER_ROW = 32


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn."""
    bodies = regexp_extract_all(text, lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"))
    return transform(
        transform(bodies, lambda body: split(body, "\n", 2)),
        lambda turn: struct(
            url_decode(turn[0]).alias("role"), unescape(turn[1]).alias("text")
        ),
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by the loss mask, or null for a part without a mask."""
    start = col("loss_start")
    end = col("loss_end")
    return unescape(substring("text", start + 1, end - start))


def build_prefix_examples(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per reply.

    Returns ``conv_id``, ``example`` (1-based), ``is_final``, ``part`` (0-based), ``text``, and the
    loss mask as the code point range ``[loss_start, loss_end)``. An example is a single row unless
    it has more than ``turns_per_part`` turns. It is then split into consecutive parts, with the
    mask in the last one, so that no single row or task has to hold a very large conversation.

    Turns after the last reply have no training target and are dropped. With ``keep_unanswered``
    they end an extra example with a null mask, so the final example is the whole conversation.

    A null role or text is treated as empty, and null ids form one conversation. Duplicate rows are
    kept as separate turns. Null turn numbers sort last, and ties are broken by role, then text.
    Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("A part has at least one turn")
    parts = _format_parts(
        _number_turns(turns, trained_role, keep_unanswered), turns_per_part
    )
    # A part appears in every example from first_example on. Distribute that fan-out in small ranges.
    example_ranges = parts.where("first_example <= n_examples").withColumn(
        "range",
        explode(sequence("first_example", "n_examples", lit(_EXAMPLES_PER_ROW))),
    )
    examples_expr = (
        f"explode(sequence(range, least(range + {_EXAMPLES_PER_ROW - 1}, n_examples)))"
    )
    return (
        example_ranges.repartition("conv_id", "part", "range")
        .selectExpr("*", f"{examples_expr} AS example")
        .selectExpr("*", "get(replies, int(example - first_example)) AS reply")
        .selectExpr(
            "conv_id",
            "example",
            "example = n_examples AS is_final",
            "part",
            f"coalesce(left(text, reply.end + {len(TURN_END) + 1}), text) AS text",
            "reply.start AS loss_start",
            "reply.end AS loss_end",
        )
    )


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute one row of checksums per conversation, to reconcile examples with their source.

    ``n_turns`` and ``turns_sha256`` cover the turns of the final example, each serialized as a role
    line and a text line. ``loss_chars`` and ``loss_sha256`` cover all trainable text, in order.
    ``formatted_chars`` is the total length of all examples. Digests are computed over whole
    strings, so this audit, unlike formatting, requires a conversation's text to fit in one row.
    """
    turns = when(col("is_final"), parse_turns(col("text")))
    lines = expr(r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))")

    def concat_ordered(order_col: str, text: Column) -> Column:
        fragments = collect_list(
            when(text.isNotNull(), struct(order_col, text.alias("text")))
        )
        return array_join(sort_array(fragments)["text"], "")

    return (
        examples.withColumns({"turns": turns, "trained": trainable_text()})
        .withColumn("lines", array_join(lines, ""))
        .groupBy("conv_id")
        .agg(
            F.sum(array_size("turns")).alias("n_turns"),
            concat_ordered("part", col("lines")).alias("lines"),
            concat_ordered("example", col("trained")).alias("trained"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(lines, 256) AS turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
        )
    )


def _number_turns(
    turns: DataFrame, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Add each turn's row number (``place``), its first ``example``, and ``n_examples``."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    df = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order_cols = [col("turn").isNull(), col("turn"), col("role"), col("text")]
    turn_window = GroupWindow.fitted_to(df, ["conv_id"], order_cols)
    is_reply = col("role") == trained_role
    df = turn_window.add(
        df.withColumn("is_reply", is_reply),
        place=group_row_number(),
        n_turns=group_sum(lit(1)),
    )
    ends_example = (is_reply | (lit(keep_unanswered) & expr("place = n_turns"))).cast(
        "long"
    )
    position_window = GroupWindow(["conv_id"], ["place"], turn_window.sliced)
    df = position_window.add(
        df, closed=running_sum(ends_example), n_examples=group_sum(ends_example)
    )
    return df.withColumn("example", col("closed") - ends_example + 1)


def _format_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into parts, each formatted once, with the offsets of its ``replies``."""
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    formatted_turns = turns.withColumn("body", escape(col("text"))).withColumns(
        {
            "part": expr(f"(place - 1) div {turns_per_part}"),
            "text": concat(header, "body", lit(f"{TURN_END}\n")),
        }
    )
    turn = struct("place", "text", "is_reply", length("body").alias("body_chars"))
    ends_expr = "aggregate(turns, array(0), (s, t) -> s || array(element_at(s, -1) + length(t.text)))"
    body_end_expr = f"ends[n + 1] - {len(TURN_END) + 1}"
    reply_expr = f"if(t.is_reply, struct({body_end_expr} - t.body_chars AS start, {body_end_expr} AS end), NULL)"
    return (
        formatted_turns.groupBy("conv_id", "part", "n_examples")
        .agg(
            F.min("example").alias("first_example"),
            sort_array(collect_list(turn)).alias("turns"),
        )
        .withColumn("ends", expr(ends_expr))
        .withColumns(
            {
                "text": array_join("turns.text", ""),
                "replies": expr(
                    f"array_compact(transform(turns, (t, n) -> {reply_expr}))"
                ),
            }
        )
        .drop("turns", "ends")
    )
