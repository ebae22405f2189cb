"""Chat records of many layouts as training texts with a loss mask.

Chat data arrives as JSON records that spell the same thing differently: a
prompt and a completion, an instruction with an input and an output, a list of
messages.  A record's nested field paths, without the fields that no layout
knows, are hashed into a fingerprint, and the fingerprint selects a declared
mapping to canonical turns (``role``, ``text``).

``format_chat`` writes turns between control strings and notes where the
assistant's texts lie.  Control strings that occur inside a text get a
backslash after their first character, so that a trainer never takes them for
real ones; ``read_chat`` takes it out again and returns exactly what went in.

Everything here is built from SQL functions.  Records of an unknown layout, and
null or broken ones, get a null ``layout`` and null ``turns``; null roles and
texts count as empty.  A record of over a megabyte that can't be parsed is an
error.  Tables with a row for each turn have no such limit: their texts never
pass through JSON.
"""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The control strings above, and those of other common templates.
_CONTROL = r"\|(?:turn|text|end|im_start|im_end|endoftext)\|>|/?s>|/?INST\]"
LARGE_BYTES = 1 << 20
_TURNS = "array<struct<role:string,text:string>>"


def _field(name: str) -> str:
    return f"coalesce(variant_get(record, '$.{name}', 'string'), '')"


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', '{role}', 'text', {text})"


def _listed(field: str, role: str, text: str) -> str:
    items = f"variant_get(record, '$.{field}', 'array<struct<{role}:string,{text}:string>>')"
    name = f"coalesce(m.{role}, '')"
    return (
        f"transform({items}, m -> named_struct('role', CASE {name} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
        f"ELSE {name} END, 'text', coalesce(m.{text}, '')))"
    )


_ASKED = f"concat_ws('\n\n', {_field('instruction')}, nullif({_field('input')}, ''))"
#: Name, required field paths, optional ones, and the SQL expression that makes turns of ``record``.
LAYOUTS = (
    ("messages", ("messages[].content", "messages[].role"), ("messages[].name",), _listed("messages", "role", "content")),
    ("shared", ("conversations[].from", "conversations[].value"), (), _listed("conversations", "from", "value")),
    ("prompt", ("completion", "prompt"), (), f"array({_turn('user', _field('prompt'))}, {_turn('assistant', _field('completion'))})"),
    ("response", ("prompt", "response"), (), f"array({_turn('user', _field('prompt'))}, {_turn('assistant', _field('response'))})"),
    (
        "system prompt",
        ("prompt", "response", "system"),
        (),
        f"array({_turn('system', _field('system'))}, {_turn('user', _field('prompt'))}, {_turn('assistant', _field('response'))})",
    ),
    ("instruction", ("instruction", "output"), ("input",), f"array({_turn('user', _ASKED)}, {_turn('assistant', _field('output'))})"),
    # An empty list has no fields below it.
    ("no messages", ("messages[]",), (), f"cast(array() as {_TURNS})"),
    ("no conversations", ("conversations[]",), (), f"cast(array() as {_TURNS})"),
)


def _shape(paths: tuple[str, ...]) -> str:
    """Field paths as ``schema_of_variant`` nests them, without types: ``<a,b:[<c,d>]>``."""
    below: dict[str, list[str]] = {}
    for path in sorted(paths):
        top, _, rest = path.partition("[]")
        below.setdefault(top, []).extend([rest.lstrip(".")] if rest else [])
    inner = [
        f"{top}:[{'<' + ','.join(rest) + '>' if rest else ''}]" if f"{top}[]" in "".join(paths) else top
        for top, rest in below.items()
    ]
    return f"<{','.join(inner)}>"


def fingerprint(record: Column) -> Column:
    """Hash of a parsed record's nested field paths, leaving out single fields that no layout has."""
    known = {part for _, must, may, _ in LAYOUTS for path in (*must, *may) for part in path.split("[]") if part}
    names = "|".join(sorted(name.lstrip(".") for name in known))
    scalar = r"(?:STRING|VOID|BIGINT|DOUBLE|FLOAT|BOOLEAN|DATE|TIMESTAMP(?:_NTZ)?|BINARY|DECIMAL\(\d+,\d+\))"
    shape = F.schema_of_variant(record)
    for pattern, by in (
        (rf"(?<=[<, ])(?!(?:{names}): )(?:`[^`]*`|[^`:<>, ]+): {scalar}(?:, )?", ""),
        (r", >", ">"),
        (rf"ARRAY<{scalar}>", "[]"),
        (rf": {scalar}", ""),
        (r"ARRAY<(OBJECT<[^<>]*>)>", "[$1]"),
        (r"OBJECT|\s", ""),
    ):
        shape = F.regexp_replace(shape, pattern, by)
    return F.xxhash64(shape)


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``layout`` and ``turns``, read from the JSON text in column ``record``."""
    # Spark can't parse records beyond a size; of large ones, any that fails is an error.
    value = F.when(F.octet_length(record) > LARGE_BYTES, F.parse_json(record)).otherwise(F.try_parse_json(record))
    parsed = records.withColumn("_parsed", value).withColumn("_print", fingerprint(F.col("_parsed")))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for name, must, may, mapping in reversed(LAYOUTS):
        variants = chain.from_iterable(combinations(may, n) for n in range(len(may) + 1))
        matches = F.col("_print").isin([F.xxhash64(F.lit(_shape((*must, *optional)))) for optional in variants])
        layout = F.when(matches, F.lit(name)).otherwise(layout)
        turns = F.when(matches, F.expr(mapping.replace("(record,", "(_parsed,"))).otherwise(turns)
    return parsed.withColumn("layout", layout).withColumn("turns", turns).drop("_parsed", "_print")


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every control string, and one more where some were."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def format_chat(chats: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``chats`` with ``formatted``, and ``loss_spans``: where (from 0, in characters) the learned texts lie."""
    parts = F.transform("turns", lambda t: F.struct(escaped(t.role).alias("role"), escaped(t.text).alias("text")))
    fixed = len(TURN) + len(TEXT)
    spans = (
        f"aggregate(_parts, named_struct('at', 0L, 'spans', cast(array() as array<struct<start:bigint,length:bigint>>)), (a, p) -> "
        f"named_struct('at', a.at + {fixed + len(END)} + length(p.role) + length(p.text), 'spans', "
        f"if(p.role = '{learned_role}', array_append(a.spans, named_struct('start', a.at + {fixed} + length(p.role), "
        f"'length', cast(length(p.text) as bigint))), a.spans))).spans"
    )
    pieces = F.transform("_parts", lambda p: F.concat(F.lit(TURN), p.role, F.lit(TEXT), p.text, F.lit(END)))
    return (
        chats.withColumn("_parts", parts)
        .withColumn("formatted", F.array_join(pieces, ""))
        .withColumn("loss_spans", F.expr(spans))
        .drop("_parts")
    )


def read_chat(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, and ``loss_texts``: what the mask covers, both read from the formatted text."""
    pieces = F.filter(F.split("formatted", r"<\|turn\|>"), lambda piece, i: i > 0)
    turns = F.transform(
        pieces,
        lambda piece: F.struct(
            unescaped(F.substring_index(piece, TEXT, 1)).alias("role"),
            unescaped(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text"),
        ),
    )
    masked = F.expr("transform(loss_spans, s -> substring(formatted, cast(s.start + 1 as int), cast(s.length as int)))")
    return formatted.withColumn("turns", turns).withColumn("loss_texts", F.transform(masked, unescaped))


def conversation_turns(rows: DataFrame) -> DataFrame:
    """The canonical turns of each ``conv_id``, from a table with a row a turn.

    Each conversation becomes a record whose texts are only named by their
    place; once the record's layout has said which text belongs where, they are
    put in.  Rows that share a turn number are ordered by role and text; rows
    without a ``conv_id`` form one conversation.
    """
    own = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("_rows"))
    messages = F.transform(
        "_rows", lambda t, i: F.struct(F.coalesce(t.role, F.lit("")).alias("role"), i.cast("string").alias("content"))
    )
    turns = canonical_turns(own.withColumn("record", F.to_json(F.struct(messages.alias("messages")))))
    text = "coalesce(_rows[cast(t.text as int)].text, '')"
    return turns.select("conv_id", F.expr(f"transform(turns, t -> named_struct('role', t.role, 'text', {text}))").alias("turns"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations, read them back and give sizes and digests of what was read."""
    read = read_chat(format_chat(conversation_turns(rows)).drop("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
