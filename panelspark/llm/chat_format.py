"""Bringing chat records of different layouts into one training format.

A record's layout is recognised by its fingerprint: the hashes of its nested
field paths.  Each known layout has a declarative mapping to canonical turns and
fits every record that has the paths which the mapping reads, whatever else is
in it.  The turns of a conversation are then written in a template
that marks where turns begin and end; the same marks inside a text are escaped
so that reading back gives the text unchanged.  Everything here is built from
Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TURN_TYPE = "array<struct<turn:bigint,role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: the field paths that it needs, and SQL over the variant ``record`` that gives its turns."""

    name: str
    paths: tuple[str, ...]
    turns: str


def _field(path: str, kind: str = "string") -> str:
    return f"try_variant_get(record, '$.{path}', '{kind}')"


def _message_list(field: str, role: str, text: str) -> str:
    messages = _field(field, f"array<struct<{role}:string,{text}:string>>")
    return f"transform({messages}, (m, i) -> struct(bigint(i) AS turn, m.{role} AS role, m.{text} AS text))"


def _exchange(*turns: tuple[str, str]) -> str:
    listed = ", ".join(f"struct({i}L AS turn, '{role}' AS role, {text} AS text)" for i, (role, text) in enumerate(turns))
    return f"array({listed})"


LAYOUTS = [
    Layout(
        "one turn a record",
        ("turn", "role", "text"),
        f"array(struct({_field('turn', 'bigint')} AS turn, {_field('role')} AS role, {_field('text')} AS text))",
    ),
    Layout("messages", ("messages.role", "messages.content"), _message_list("messages", "role", "content")),
    Layout("conversations", ("conversations.from", "conversations.value"), _message_list("conversations", "from", "value")),
    Layout(
        "prompt and completion",
        ("prompt", "completion"),
        _exchange(("user", _field("prompt")), ("assistant", _field("completion"))),
    ),
    Layout(
        "prompt and response",
        ("prompt", "response"),
        _exchange(("user", _field("prompt")), ("assistant", _field("response"))),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        _exchange(
            ("user", f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))"),
            ("assistant", _field("output")),
        ),
    ),
]
#: Role names of other layouts and what they are called here.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(json: Column) -> Column:
    """Hashes of a JSON record's field paths: its own fields, and those of objects in its lists after a point."""
    fields = F.map_entries(F.from_json(json, "map<string,string>"))

    def paths(field: Column) -> Column:
        elements = F.when(field.value.startswith("[{"), F.from_json(field.value, "array<map<string,string>>"))
        names = F.array_distinct(F.flatten(F.transform(elements, lambda e: F.map_keys(e))))
        below = F.transform(names, lambda name: F.concat(field.key, F.lit("."), name))
        return F.concat(F.array(field.key), F.coalesce(below, F.array().cast("array<string>")))

    return F.transform(F.flatten(F.transform(fields, paths)), lambda path: F.xxhash64(path))


def canonical_turns(records: DataFrame, id_col: str, json_col: str, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role``, ``text``, and the record's ``layout``.

    Records with the same ``id_col`` form one conversation.  A null text or
    role becomes empty.  A record that is no JSON or has an unknown layout, or
    no turns, gives one row without turn, role and text, so that none gets
    lost unseen.
    """
    parsed = records.select(F.col(id_col).alias("conv_id"), F.try_parse_json(json_col).alias("record"), fingerprint(F.col(json_col)).alias("paths"))
    known = F.lit(None).cast("string")
    turns = F.lit(None).cast(TURN_TYPE)
    # Where several layouts fit, the first one counts.
    for layout in reversed(layouts):
        same = F.size(F.array_except(F.array(*[F.xxhash64(F.lit(path)) for path in layout.paths]), "paths")) == 0
        known = F.when(same, layout.name).otherwise(known)
        turns = F.when(same, F.expr(layout.turns).cast(TURN_TYPE)).otherwise(turns)
    rows = parsed.select("conv_id", known.alias("layout"), F.explode_outer(turns).alias("t"))
    role = F.coalesce("t.role", F.lit(""))
    for other, name in ROLES.items():
        role = F.when(F.col("t.role") == other, name).otherwise(role)
    found = F.col("t").isNotNull()
    return rows.select(
        "conv_id",
        "layout",
        "t.turn",
        F.when(found, role).alias("role"),
        F.when(found, F.coalesce("t.text", F.lit(""))).alias("text"),
    )


def escaped(text: Column) -> Column:
    """``text`` without ``<|``: a backslash more stands between the two characters than before."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, which joined give its formatted text, and ``n_unknown``.

    A segment's ``loss`` tells whether a model is trained to write it: it is
    true for the texts of ``trained_role`` and false for marks and for all
    other texts.  Turns go by number; those with the same number, repeated
    ones too, by role and text.  Rows without a turn's role, which stand for
    records of unknown layouts, are no segments but counted in ``n_unknown``.
    """
    parts = F.transform(
        F.sort_array(F.collect_list(F.when(F.col("role").isNotNull(), F.struct("turn", "role", "text")))),
        lambda t: F.array(
            F.struct(F.concat(F.lit(TURN_START), F.url_encode(t.role), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t.text).alias("text"), (t.role == trained_role).alias("loss")),
            F.struct(F.lit(TURN_END + "\n").alias("text"), F.lit(False).alias("loss")),
        ),
    )
    return turns.groupBy("conv_id").agg(F.flatten(parts).alias("segments"), F.count_if(F.col("role").isNull()).alias("n_unknown"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def trained_text(segments: Column) -> Column:
    """The text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of structs of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
            unescaped(F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
        ),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations kept as one row per turn, and describe what reading the output gives.

    Returns per conversation its number of turns and a digest of them, size and
    digest of the text under the loss mask, and the size of the whole output.
    """
    record = F.to_json(F.struct("turn", "role", "text"), {"ignoreNullFields": "false"})
    chats = format_chats(canonical_turns(conversations.select("conv_id", record.alias("json")), "conv_id", "json"))
    read = chats.select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained")
    ).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
