r"""Chat conversations as training text that a parser reads back without loss.

A turn is written as ``### role: text</turn>`` and a line break. The parser cuts at
``</turn>`` and a line break, takes the role up to the first ``: ``, and drops the backslash
of each escape. Every turn is first written as it is and parsed again. Where that gives
anything else than the source, or a control string stands in it, the turn is escaped: backslashes are doubled, and one is put
inside ``###``, ``</turn>`` and, in roles, ``: ``, so that no control string is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"


def _escaped(text: Column) -> Column:
    text = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(F.regexp_replace(text, "#(?=##)", r"#\\"), "</turn>", r"<\\/turn>")


def unescaped(text: Column) -> Column:
    """The source of a text that stands in a formatted conversation."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), role, F.lit(": "), text, F.lit(END))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    pieces = F.split(formatted, END, -1)

    def turn(piece: Column) -> Column:
        colon = F.instr(piece, ": ")
        role, text = F.substring(piece, F.lit(5), colon - 5), F.substring(piece, colon + 2, F.length(piece))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows go by turn, ties by role and text; repeated rows stay. NULL roles and texts count as
    empty, NULL ids as one conversation. ``loss_spans`` holds (start, length) in characters
    of the texts that a model learns to write: those of ``learn_role``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _rendered(F.col("role"), F.col("text"))
    safe_role = F.regexp_replace(_escaped(F.col("role")), ": ", r":\\ ")
    control = F.concat("role", F.lit("\n"), "text").rlike("###|</turn>")
    same = (parsed_turns(plain) == F.array(F.struct("role", "text"))) & ~control
    shown_role = F.when(same, F.col("role")).otherwise(safe_role)
    shown_text = F.when(same, F.col("text")).otherwise(_escaped(F.col("text")))
    shown = source.select(
        "conv_id", "turn", "role", "text", shown_role.alias("shown_role"), shown_text.alias("shown_text")
    ).withColumn("piece", _rendered(F.col("shown_role"), F.col("shown_text")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = shown.select(
        "conv_id",
        "piece",
        (F.col("role") == learn_role).alias("learn"),
        F.length("shown_text").cast("long").alias("size"),
        F.sum(F.length("piece")).over(in_order).alias("end"),
        F.count(F.lit(1)).over(in_order).alias("nth"),
    )
    span = F.struct((F.col("end") - len(END) - F.col("size")).alias("start"), F.col("size").alias("length"))
    gathered = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("nth", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("learn"), span))).alias("loss_spans"),
    )
    return gathered.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask in order, unescaped."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))),
        "",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of what the formatted conversations say when they are read back."""
    parsed = parsed_turns(F.col("formatted"))
    learnt = loss_text(F.col("formatted"), F.col("loss_spans"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        format_conversations(turns)
        .select("conv_id", "formatted", parsed.alias("turns"), learnt.alias("learnt"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(whole, 256).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
