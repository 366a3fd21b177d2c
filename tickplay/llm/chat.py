"""Reconstruct conversations from a chat service's event log and render them for training.

The log has these columns:

- `conv_id`: the conversation ID.
- `turn`, `message_id`: the message's position in the conversation, and its ID within that turn.
- `seq`: the event sequence number.
- `kind`: `message` starts a message with `text`, `delta` appends `text` to it, `edit` and
  `regenerate` replace its content with `text`, and `delete` removes it.
- `role`: the speaker; only required on one event per message.

The log is shuffled once, by conversation and segment. Long conversations are split into segments
with a fixed number of turns, which are resolved and rendered independently, so no task or row has
to hold an entire conversation. Only built-in Spark functions are used.
"""

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickplay.operators.shaping import with_columns_evaluated_once

EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
SEGMENT_TURNS = 256
_REPLACING_KINDS = ("message", "edit", "regenerate", "delete")

# Chat template: the token that starts a segment, and each role's opening and closing markers.
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Other roles are rendered by name, with markers before the name, before the text and after the text.
OTHER_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)

_SEGMENT_KEY = ["conv_id", "segment"]
_MESSAGE_KEY = [*_SEGMENT_KEY, "turn", "message_id"]


def format_chats(events: DataFrame, *, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Return one row per `conv_id` and `segment`, with `formatted`, `loss_spans` and `n_turns`.

    A loss span is the `start` (zero-based, in code points) and `length` of an assistant message's
    text in `formatted`. Extra input columns are ignored.

    Redelivered events are deduplicated. Ties on `seq` are broken by putting replacements before
    deltas, then by kind and text; a null `seq` sorts first. A null kind defaults to `message`, and
    unknown kinds are ignored. A null text or role defaults to the empty string. Messages within a
    turn are ordered by their first `seq`, role and text. Messages with a null turn form a final
    null segment, and those with a null `conv_id` are grouped into one conversation.
    """
    return render_chat_template(resolve_messages(events, segment_turns=segment_turns))


def resolve_messages(
    events: DataFrame, *, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return each non-deleted message's final `role` and `text`, and its first `seq` as `opened`."""
    valid_events = (
        events.select(*EVENT_COLUMNS)
        .fillna({"kind": "message", "text": ""})
        .filter(F.col("kind").isin("delta", *_REPLACING_KINDS))
        .withColumn("segment", F.floor(F.col("turn") / segment_turns))
        .withColumn("appends", F.col("kind") == "delta")
        .repartition(*_SEGMENT_KEY)
    )
    running_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "seq", "appends", "kind", "text", "role"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    replacement_count = F.count_if(~F.col("appends"))
    current_events = valid_events.withColumns(
        {
            "speaker": F.first("role", ignorenulls=True).over(full_window),
            "opened": F.min("seq").over(full_window),
            "is_current": replacement_count.over(running_window)
            == replacement_count.over(full_window),
        }
    ).filter("is_current")
    chunks = F.array_sort(F.collect_set(F.struct("seq", "appends", "text")))
    return (
        current_events.groupBy(*_MESSAGE_KEY)
        .agg(
            F.min("opened").alias("opened"),
            F.coalesce(F.min("speaker"), F.lit("")).alias("role"),
            F.array_join(chunks["text"], "").alias("text"),
            F.bool_or(F.col("kind") == "delete").alias("deleted"),
        )
        .filter(~F.col("deleted"))
        .drop("deleted")
    )


def render_chat_template(messages: DataFrame) -> DataFrame:
    """Apply the chat template to the output of `resolve_messages`, as described in `format_chats`."""
    role = F.col("role")
    prefix = F.concat(
        F.lit(OTHER_ROLE_MARKERS[0]),
        escape_control_strings(role),
        F.lit(OTHER_ROLE_MARKERS[1]),
    )
    suffix = F.lit(OTHER_ROLE_MARKERS[2])
    for role_name, (opening, closing) in ROLE_MARKERS.items():
        prefix = F.when(role == role_name, opening).otherwise(prefix)
        suffix = F.when(role == role_name, closing).otherwise(suffix)
    turns = with_columns_evaluated_once(
        messages,
        before=prefix,
        body=escape_control_strings(F.col("text")),
        after=suffix,
    )

    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(
        "turn", "opened", "role", "text"
    )
    cumulative_length = F.sum(
        F.length("before") + F.length("body") + F.length("after")
    ).over(segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turns_with_offsets = turns.withColumn("end", len(BOS_TOKEN) + cumulative_length)
    span = F.struct(
        (F.col("end") - F.length("after") - F.length("body")).alias("start"),
        F.length("body").cast("long").alias("length"),
    )
    turn = F.struct(
        "end",
        F.concat("before", "body", "after").alias("piece"),
        F.when(role == "assistant", span).alias("span"),
    )
    segments = turns_with_offsets.groupBy(*_SEGMENT_KEY).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return segments.select(
        *_SEGMENT_KEY,
        F.concat(F.lit(BOS_TOKEN), F.array_join("turns.piece", "")).alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
        F.size("turns").cast("long").alias("n_turns"),
    )


def escape_control_strings(text: Column) -> Column:
    r"""Insert a backslash into each control string so that message text cannot inject a turn.

    `</s>` becomes `<\/s>`, and `<\/s>` becomes `<\\/s>`. All other text is unchanged.
    """
    return F.regexp_replace(text, f"({_control_prefix_pattern()})", r"$1\\")


def unescape_control_strings(text: Column) -> Column:
    """Reverse `escape_control_strings`."""
    return F.regexp_replace(text, rf"({_control_prefix_pattern()})\\", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered segment into an array of structs with `role` and `text`."""
    templates = [*ROLE_MARKERS.values(), OTHER_ROLE_MARKERS]
    turn_pattern = "|".join(
        ".*?".join(map(re.escape, template)) for template in templates
    )
    other_role_pattern = "(?s)" + "(.*?)".join(map(re.escape, OTHER_ROLE_MARKERS))

    def parse_turn(turn: Column) -> Column:
        role = unescape_control_strings(F.regexp_extract(turn, other_role_pattern, 1))
        body = F.regexp_extract(turn, other_role_pattern, 2)
        for role_name, (opening, closing) in ROLE_MARKERS.items():
            content = F.substring(
                turn, len(opening) + 1, F.length(turn) - len(opening + closing)
            )
            role = F.when(turn.startswith(opening), role_name).otherwise(role)
            body = F.when(turn.startswith(opening), content).otherwise(body)
        return F.struct(
            role.alias("role"), unescape_control_strings(body).alias("text")
        )

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(f"(?s){turn_pattern}"), 0), parse_turn
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape_control_strings(
            F.substring(formatted, span.start + 1, span.length)
        ),
    )


def _control_prefix_pattern() -> str:
    """Build a regex that matches the first character of an escaped or unescaped control string."""
    suffixes_by_prefix = defaultdict(list)
    for control_string in CONTROL_STRINGS:
        suffixes_by_prefix[re.escape(control_string[0])].append(
            re.escape(control_string[1:])
        )
    return "|".join(
        rf"{prefix}(?=\\*+(?:{'|'.join(suffixes)}))"
        for prefix, suffixes in suffixes_by_prefix.items()
    )
