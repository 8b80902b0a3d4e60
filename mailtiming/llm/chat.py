"""Turn prompt, instruction and message tables into one chat format.

A table's layout is recognised by a hash of its nested field paths, which
selects a declared mapping to canonical turn rows. Turns are then written in a
template that marks them and escapes its own control strings inside texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Paths of all leaf fields with their types, as ``messages[].role:string``."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path + "[]")
    return [f"{path}:{kind.simpleString()}".lower()]


def layout_hash(paths: Iterable[str]) -> str:
    """Hash of a set of field paths; their order does not matter."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """A known table layout.

    ``turns`` is an SQL expression for ``array<struct<role, text>>`` of one
    row. Without it each row is a turn already, and ``order`` names its number.
    """

    name: str
    paths: tuple[str, ...]
    turns: str | None = None
    order: str | None = None

    @property
    def hash(self) -> str:
        return layout_hash(self.paths)


#: Layouts with more fields come first, as they may contain a smaller one's.
LAYOUTS = (
    Layout("turn rows", ("turn:bigint", "role:string", "text:string"), order="turn"),
    Layout("instruction with input", ("instruction:string", "input:string", "output:string"),
           "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', instruction, nullif(input, ''))),"
           " named_struct('role', 'assistant', 'text', output))"),
    Layout("messages", ("messages[].role:string", "messages[].content:string"),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout("speaker list", ("conversations[].from:string", "conversations[].value:string"),
           "transform(conversations, m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user'"
           " WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))"),
    Layout("prompt and response", ("prompt:string", "response:string"),
           "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', response))"),
)


def recognise_layout(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The first layout whose hash equals that of the table's fields it names.

    Columns that a layout does not name are ignored. Raises ``ValueError`` if
    no layout fits.
    """
    found = set(field_paths(schema))
    for layout in layouts:
        if layout_hash(found & set(layout.paths)) == layout.hash:
            return layout
    raise ValueError(f"no chat layout has the fields {sorted(found)}")


def canonical_turns(table: DataFrame, key: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turn rows ``conversation, turn, role, text`` of any recognised layout.

    NULL roles and texts become empty; a row with a NULL or empty message list
    has no turns.
    """
    layout = recognise_layout(table.schema, layouts)
    if layout.turns is None:
        turns = table.select(F.col(key).alias("conversation"), F.col(layout.order).alias("turn"), "role", "text")
    else:
        turns = (table.select(F.col(key).alias("conversation"), F.posexplode(F.expr(layout.turns)).alias("turn", "said"))
                 .select("conversation", F.col("turn").cast("long"), "said.role", "said.text"))
    return turns.select("conversation", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))


def escaped(text: Column) -> Column:
    """Break up control openings: a backslash doubles, ``<|`` becomes ``<\\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`: every backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conversation``, ``formatted`` and ``loss_turns``.

    Turns are written in order of their number, unnumbered ones first, ties by
    role and text; repeated rows are written each time. ``loss_turns`` says for every turn whether
    training loss applies to its text: to assistants' only. A conversation is
    one string and so must fit in an executor's memory.
    """
    def said(turn: Column) -> Column:
        return F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"), escaped(turn["text"]), F.lit(END + "\n"))

    gathered = turns.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text"))).alias("turns"))
    return gathered.select("conversation", F.array_join(F.transform("turns", said), "").alias("formatted"),
                           F.transform("turns.role", lambda role: role == "assistant").alias("loss_turns"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``, as they were before formatting."""
    marked = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda part: part != "")
    return F.transform(marked, lambda part: F.struct(
        F.url_decode(F.substring_index(part, "\n", 1)).alias("role"),
        unescaped(F.regexp_extract(part, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def loss_text(turns: Column, loss_turns: Column) -> Column:
    """All text under the loss mask, in order."""
    kept = F.filter(F.arrays_zip(turns.alias("said"), loss_turns.alias("learned")), lambda turn: turn["learned"])
    return F.array_join(F.transform(kept, lambda turn: turn["said"]["text"]), "")
