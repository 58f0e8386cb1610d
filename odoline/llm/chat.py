"""Chat records of different layouts as one canonical form, and as training text.

A record's layout is known by its fingerprint: a hash of the nested field
paths it has, among those that any layout names.  The fingerprint selects a
declarative mapping from fields to turns, so a new layout is a new entry in
``LAYOUTS``.  The training text marks turns with control strings; the same
strings inside texts are escaped so that reading the text back gives the
turns unchanged.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoline.llm.batches import free_name

TURNS = "array<struct<role: string, text: string>>"

#: By default the JSON reader takes no text above 20 million characters, and some that isn't JSON.
READ = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Objects are read as maps, which tell a field that is null from a missing one.
OBJECT, TEXTS, MESSAGES = "map<string, string>", "array<string>", "array<map<string, string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout and the turns they hold.

    ``turns`` pairs a role with the paths whose texts, joined by an empty
    line, are its text.  For a list of messages ``messages`` has the paths of the
    list and the names of its role and text fields; ``roles`` renames roles.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        if self.messages:
            at, role, text = self.messages
            return (f"{at}[0].{role}", f"{at}[0].{text}")
        return tuple(p for _, paths in self.turns for p in paths)


LAYOUTS = (
    Layout("prompt", (("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
    Layout("system_prompt", (("system", ("$.system",)), ("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
    Layout("instruction", (("user", ("$.instruction",)), ("assistant", ("$.output",)))),
    Layout("instruction_input", (("user", ("$.instruction", "$.input")), ("assistant", ("$.output",)))),
    Layout("messages", messages=("$.messages", "role", "content")),
    Layout("from_value", messages=("$.conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
)


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def _steps(path: str) -> tuple[str | int, ...]:
    """Field names and list places of a path such as ``$.chats[0].prompt``."""
    found = re.findall(r"""\.([^.\[]+)|\[(\d+)\]|\[['"](.*?)['"]\]""", path)
    return tuple(int(place) if place else name or quoted for name, place, quoted in found)


def _holder(path: str) -> tuple[tuple[str | int, ...], str]:
    """Steps and type of the object or list that holds the field at ``path``."""
    *steps, last = _steps(path)
    return tuple(steps), TEXTS if isinstance(last, int) else OBJECT


def _read(record: Column, steps: tuple[str | int, ...], kind: str) -> Column:
    """What lies at ``steps`` of a JSON text; NULL where it is missing or not of type ``kind``.

    Messages are read one by one, so one that is no object leaves the others.
    """
    if kind == MESSAGES:
        return F.transform(_read(record, steps, TEXTS), lambda m: F.from_json(m, OBJECT, READ))
    for step in reversed(steps):
        kind = f"array<{kind}>" if isinstance(step, int) else f"struct<`{step.replace('`', '``')}`: {kind}>"
    found = F.from_json(record, kind, READ)
    for step in steps:
        found = F.get(found, F.lit(step)) if isinstance(step, int) else found.getField(step)
    return found


def _fingerprint_of(parts: dict, layouts: tuple[Layout, ...]) -> Column:
    """The fingerprint of a record: fields that no layout names don't count."""
    present = {}
    for layout in layouts:
        for path in layout.paths:
            last = _steps(path)[-1]
            if layout.messages:
                present[path] = F.map_contains_key(F.get(parts[_steps(layout.messages[0]), MESSAGES], F.lit(0)), last)
            elif isinstance(last, int):
                present[path] = F.size(parts[_holder(path)]) > last
            else:
                present[path] = F.map_contains_key(parts[_holder(path)], last)
    return F.sha2(F.concat_ws(",", *[F.when(present[p], F.lit(p)) for p in sorted(present)]), 256)


def _turns_of(parts: dict, layout: Layout) -> Column:
    if layout.messages:
        at, role, text = layout.messages
        renamed = lambda r: F.coalesce(*[F.when(r == old, new) for old, new in layout.roles], r, F.lit(""))
        return F.transform(parts[_steps(at), MESSAGES], lambda m: F.struct(
            renamed(m[role]).alias("role"), F.coalesce(m[text], F.lit("")).alias("text")
        ))
    field = lambda p: F.coalesce(F.try_element_at(parts[_holder(p)], F.lit(_steps(p)[-1] + 1 if _holder(p)[1] == TEXTS else _steps(p)[-1])), F.lit(""))
    text = lambda paths: F.concat_ws("\n\n", *[field(p) for p in paths])
    return F.array(*[F.struct(F.lit(role).alias("role"), text(paths).alias("text")) for role, paths in layout.turns])


def canonical_turns(records: DataFrame, column: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with layout and turns in place of the JSON text ``column``.

    NULL texts and roles become empty.  A record that is NULL, not valid
    JSON or of no known layout keeps its row, with a NULL layout and no turns.
    """
    kept = [F.col(f"`{c}`") for c in records.columns if c.lower() not in (column.lower(), "layout", "turns")]
    read = dict.fromkeys(
        (_steps(layout.messages[0]), MESSAGES) if layout.messages else _holder(p) for layout in layouts for p in layout.paths
    )
    names = {part: free_name(records.columns, f"record_part_{i}") for i, part in enumerate(read)}
    parts = {part: F.col(name) for part, name in names.items()}
    parsed = records.select(*kept, *[_read(F.col(f"`{column}`"), *part).alias(name) for part, name in names.items()])
    mark = free_name(records.columns, "record_fingerprint")
    marked = parsed.withColumn(mark, _fingerprint_of(parts, layouts))
    name, turns = F.lit(None).cast("string"), F.expr(f"CAST(array() AS {TURNS})")
    for layout in layouts:
        matches = F.col(mark) == fingerprint(layout.paths)
        name = F.when(matches, F.lit(layout.name)).otherwise(name)
        turns = F.when(matches, _turns_of(parts, layout)).otherwise(turns)
    return marked.select(*kept, name.alias("layout"), turns.cast(TURNS).alias("turns"))


BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """One more backslash between any ``<`` and ``|``, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~"))


def format_turns(chats: DataFrame, learned: str = "assistant") -> DataFrame:
    """``chats`` with the training text ``formatted`` and ``loss_spans``, in place of the turns.

    The spans (start and end in code points) cover the texts of the role
    to learn, without their marks.  A chat without turns gives an empty text.
    """
    kept = [F.col(f"`{c}`") for c in chats.columns if c.lower() not in ("turns", "formatted", "loss_spans")]
    marked = free_name(chats.columns, "safe_turns")
    safe = F.transform("turns", lambda t: F.struct(
        _escape_role(t["role"]).alias("role"), escape(t["text"]).alias("text"), (t["role"] == learned).alias("learned")
    ))
    whole = F.transform(marked, lambda t: F.concat(F.lit(BEGIN), t["role"], F.lit("\n"), t["text"], F.lit(END)))
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start: int, end: int>>)").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + len(BEGIN) + F.length(turn["role"]) + 1
        end = begin + F.length(turn["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn["learned"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    return chats.select(*kept, safe.alias(marked)).select(
        *kept, F.array_join(whole, "").alias("formatted"),
        F.aggregate(marked, start, step, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns that a training text was made of."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    role = lambda part: F.substring_index(F.substr(part, F.lit(len(BEGIN) + 1)), "\n", 1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        _unescape_role(role(part)).alias("role"),
        unescape(F.substr(part, F.length(role(part)) + len(BEGIN) + 2)).alias("text"),
    ))


def read_learned(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])))


def training_digests(records: DataFrame, key: str, column: str = "record") -> DataFrame:
    """Digests of what the training text of every record holds, read back from that text.

    ``key``, n_turns, turns_sha256 (role and text of each turn, a line each),
    loss_chars and loss_sha256 (all text to learn), formatted_chars.  A record
    of which no turn can be read is an error, so none is lost unseen.
    """
    name = F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("NULL"))
    unread = F.raise_error(F.concat(F.lit("No turns could be read from record "), name))
    chats = canonical_turns(records.select(key, column), column)
    formatted = format_turns(chats.withColumn("turns", F.when(F.size("turns") > 0, F.col("turns")).otherwise(unread)))
    read = formatted.select(
        key, "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"),
    )
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        key, F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
