"""Rebuild conversations from their event logs and render them for training with a loss mask.

Events have the columns ``conv_id, turn, seq, kind, role, text``. Within a turn, in ``seq`` order:

- ``message`` starts a message with a role and initial text;
- ``delta`` appends a streamed chunk to the most recent message;
- ``edit`` replaces its text and ``regenerate`` restarts it, even if it was deleted;
- ``delete`` removes it, along with any late-arriving deltas.
"""

import re
from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlake.llm.documents import to_valid_text
from requestlake.llm.spans import prefix_scan, span, extract_span_texts

# Tie-break order for events with the same ``seq``.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

TURNS_PER_PART = 1024


class ChatTemplate(NamedTuple):
    """The control strings that open and close each role's turn.

    A role missing from ``markers`` is rendered between the first two ``other_markers``. Text is
    escaped by doubling backslashes and inserting a backslash after the first character of each
    control string. For this to be unambiguous, the first character of a control string must not
    appear at a later position in any control string.
    """

    markers: Mapping[str, tuple[str, str]] = {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }
    other_markers: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        """Escape a text so that it contains no control strings."""
        first_char_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self._control_strings()
        )
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        """Return the opening marker for a role's turn."""
        role_prefix, role_suffix, _ = map(F.lit, self.other_markers)
        known_marker = _map_lookup(
            {name: pair[0] for name, pair in self.markers.items()}, role
        )
        return F.coalesce(
            known_marker, F.concat(role_prefix, self.escape(role), role_suffix)
        )

    def closing(self, role: Column) -> Column:
        """Return the closing marker for a role's turn."""
        known_marker = _map_lookup(
            {name: pair[1] for name, pair in self.markers.items()}, role
        )
        return F.coalesce(known_marker, F.lit(self.other_markers[2]))

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into one ``role, text`` struct per turn."""
        control_pattern = "|".join(map(re.escape, self._control_strings()))
        closing_markers = [
            self.other_markers[2],
            *(closing for _, closing in self.markers.values()),
        ]
        turn_pattern = f"(?s).*?(?:{'|'.join(map(re.escape, closing_markers))})"
        role_by_marker = {opening: role for role, (opening, _) in self.markers.items()}

        def parse_turn(turn: Column) -> Column:
            fields = F.split(turn, control_pattern)
            known_role = _map_lookup(
                role_by_marker, F.regexp_extract(turn, control_pattern, 0)
            )
            role = F.coalesce(known_role, self.unescape(fields[1]))
            text = F.element_at(fields, -2)
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        return F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 0), parse_turn
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped texts covered by the loss mask."""
        return F.transform(
            extract_span_texts(formatted, loss_spans), lambda text: self.unescape(text)
        )

    def _control_strings(self) -> list[str]:
        strings = [*chain.from_iterable(self.markers.values()), *self.other_markers]
        reserved_chars = {"\\", *(string[:1] for string in strings)}
        if any(
            len(string) < 2 or reserved_chars & set(string[1:]) for string in strings
        ):
            raise ValueError(
                f"The control strings {strings} could overlap a text or each other."
            )
        return strings


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed ``conv_id, turn, role, text`` rows into an event log."""
    event_cols = {"seq": F.lit(0).cast("long"), "kind": F.lit("message")}
    return turns_df.select("conv_id", "turn", "role", "text").withColumns(event_cols)


def replay_events(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay the event log and return the final messages as ``conv_id, part, turn, message, role, text``.

    The log is shuffled once, by conversation and ``part``. Each part is a bucket of
    ``turns_per_part`` consecutive turns, so a very long conversation does not become a hot key.
    ``message`` is the message's sequence number within its turn.

    Null texts and roles are treated as empty. A null ``conv_id`` forms its own conversation, and a
    null ``turn`` or ``seq`` sorts last. Ties are broken by kind, role and text. Redelivered deltas
    are deduplicated, but ``message`` events are not. Events before a turn's first ``message`` form
    their own message, and events of an unknown kind are ignored.
    """
    kind_order = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    event_order = (F.col("seq").asc_nulls_last(), kind_order, "role", "text")
    turn_window = Window.partitionBy("conv_id", "part", "turn").orderBy(*event_order)
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    message_keys = ("conv_id", "part", "turn", "message")
    message_window = Window.partitionBy(*message_keys)

    is_delta = F.col("kind") == "delta"
    dedup_key = F.struct("seq", "kind", "text")
    last_restart = F.max(F.when(~is_delta, F.struct("place", "kind"))).over(
        message_window
    )
    first_role = F.min(F.when(F.col("role") != "", F.struct("place", "role"))).over(
        message_window
    )
    text_chunks = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    return (
        events_df.filter(F.col("kind").isin(*EVENT_KINDS))
        .select(
            "conv_id",
            "turn",
            "seq",
            "kind",
            *(to_valid_text(c).alias(c) for c in ("role", "text")),
        )
        .withColumn("part", F.floor(F.col("turn") / turns_per_part))
        .repartition("conv_id", "part")
        .withColumns(
            {
                "place": F.row_number().over(turn_window),
                "message": F.count_if(F.col("kind") == "message").over(running_window),
                "is_redelivery": is_delta
                & dedup_key.eqNullSafe(F.lag(dedup_key).over(turn_window)),
            }
        )
        .withColumns(
            {"restart": last_restart, "role": to_valid_text(first_role["role"])}
        )
        .filter(F.col("place") >= F.coalesce("restart.place", F.lit(0)))
        .filter(~F.col("restart.kind").eqNullSafe("delete") & ~F.col("is_redelivery"))
        .groupBy(*message_keys, "role")
        .agg(F.array_join(text_chunks, "").alias("text"))
    )


def render_conversations(
    messages_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the output of ``replay_events`` as ``conv_id, part, formatted, loss_spans``.

    Concatenating a conversation's parts in order, nulls last, yields its full rendering. Spans are
    code point offsets into ``formatted`` and cover exactly the escaped texts of the trained role.
    """
    role = F.col("role")
    turn_struct = F.struct(
        "turn",
        "message",
        template.opening(role).alias("opening"),
        template.escape(F.col("text")).alias("body"),
        template.closing(role).alias("closing"),
        (role == template.trained_role).alias("is_trained"),
    )

    def compute_loss_span(turn: Column, turn_end: Column) -> Column:
        body_end = turn_end - F.length(turn["closing"])
        return F.when(
            turn["is_trained"], span(body_end - F.length(turn["body"]), body_end)
        )

    rendered_turns = F.transform(
        "turns", lambda t: F.concat(t["opening"], t["body"], t["closing"])
    )
    end_offsets = prefix_scan(
        F.transform(rendered_turns, lambda text: F.length(text)), lambda a, b: a + b
    )
    return (
        messages_df.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.array_join(rendered_turns, "").alias("formatted"),
            F.array_compact(F.zip_with("turns", end_offsets, compute_loss_span)).alias(
                "loss_spans"
            ),
        )
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )
