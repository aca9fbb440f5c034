"""Formatting of chat examples that arrive in different layouts.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """The paths of all leaf fields in lower case; ``[]`` stands for a list's items."""
    if isinstance(schema, T.StructType):
        return [p for f in schema.fields for p in field_paths(f.dataType, f"{prefix}.{f.name.lower()}".lstrip("."))]
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    return [prefix]


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"))


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(items: Column, role: str, text: str) -> Column:
    return F.transform(
        items,
        lambda x: F.struct(
            F.coalesce(x[role].cast("string"), F.lit("")).alias("role"),
            F.coalesce(x[text].cast("string"), F.lit("")).alias("text"),
        ),
    )


#: Layouts by their filled leaf fields, and how each becomes turns.
LAYOUTS = {
    ("messages[].role", "messages[].text"): lambda r: _turns(r["messages"], "role", "text"),
    ("messages[].content", "messages[].role"): lambda r: _turns(r["messages"], "role", "content"),
    ("conversations[].from", "conversations[].value"): lambda r: _turns(r["conversations"], "from", "value"),
    ("completion", "prompt"): lambda r: F.array(_turn("user", r["prompt"]), _turn("assistant", r["completion"])),
    ("instruction", "output"): lambda r: F.array(_turn("user", r["instruction"]), _turn("assistant", r["output"])),
    ("input", "instruction", "output"): lambda r: F.array(
        _turn("user", F.concat_ws("\n\n", r["instruction"], r["input"])), _turn("assistant", r["output"])
    ),
}
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def canonical_turns(examples: DataFrame) -> DataFrame:
    """Add ``turns``, a list of (role, text), whatever layout a row of ``examples`` has.

    The paths of the top-level fields that a row fills, nested ones included,
    are hashed; the hash selects one of ``LAYOUTS``. So rows of several
    layouts can share a table in which each leaves the others' fields null.
    Columns that no layout knows are kept and don't count. A row of unknown
    layout gets null ``turns``; an existing column of that name is replaced.
    """
    known = {p for paths in LAYOUTS for p in paths}
    own = {f.name: [p for p in field_paths(T.StructType([f])) if p in known] for f in examples.schema.fields}
    filled = F.flatten(
        F.array(
            F.array().cast("array<string>"),
            *(
                F.when(F.col(f"`{name}`").isNotNull(), F.array(*map(F.lit, paths))).otherwise(F.array().cast("array<string>"))
                for name, paths in own.items()
                if paths
            ),
        )
    )
    names = {name.lower(): F.col(f"`{name}`") for name in own}
    present = {p for paths in own.values() for p in paths}
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        if present.issuperset(paths):
            mark = _fingerprint(F.array(*map(F.lit, paths)))
            turns = F.when(F.col("__layout") == mark, mapping(names)).otherwise(turns)
    renamed = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return (
        examples.withColumn("__layout", _fingerprint(filled))
        .withColumn("turns", turns)
        .withColumn(
            "turns",
            F.transform(
                "turns", lambda t: F.struct(F.coalesce(F.try_element_at(renamed, t["role"]), t["role"]).alias("role"), t["text"].alias("text"))
            ),
        )
        .drop("__layout")
    )


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ...; no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chat(conversations: DataFrame) -> DataFrame:
    """Add ``segments`` to rows with ``turns``: the formatted chat in pieces, each under the loss mask or not.

    Joined, the pieces read ``<|im_start|>role``, a line feed, the text and
    ``<|im_end|>`` for each turn. Only assistants' texts bear loss. Control
    strings inside roles and texts are escaped, and a role's line feeds are
    written ``<|lf|>``, so ``read_chat`` gets back exactly what went in. Null
    or no turns give no segments.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    formatted = F.transform(
        F.coalesce("turns", F.array().cast(TURNS)),
        lambda t: F.array(
            piece(F.concat(F.lit(OPEN), F.replace(escape(t["role"]), F.lit("\n"), F.lit("<|lf|>")), F.lit("\n")), False),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
            piece(F.lit(CLOSE), False),
        ),
    )
    return conversations.withColumn("segments", F.flatten(formatted))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted chat."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.replace(F.substring(part, F.char_length(role) + 2, F.char_length(part)), F.lit(CLOSE), F.lit(""))
        return F.struct(
            unescape(F.replace(role, F.lit("<|lf|>"), F.lit("\n"))).alias("role"), unescape(text).alias("text")
        )

    return F.transform(parts, turn)


def conversation_rows(turns: DataFrame) -> DataFrame:
    """Gather rows of (conv_id, turn, role, text) into one ``messages`` row per conversation.

    Turns go by number, ties by role and text; repeated rows stay. Null roles
    and texts become empty. A conversation is one example and so one row.
    """
    return turns.groupBy("conv_id").agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
                    )
                )
            ),
            lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")),
        ).alias("messages")
    )
