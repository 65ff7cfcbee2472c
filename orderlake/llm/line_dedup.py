"""Lines that repeat an earlier line, exactly or with one word inserted, dropped or changed.

Equal lines collapse first. Two different lines within one word of each other still share
their first or their last half, so only lines that share a half with another one go on.
Those emit their deletion neighbourhood: a key for the line and one for each word left
out. A variant is compared word by word with the earliest line that equals it, or that
equals it without the word at the same place: both are one edit away.

A line's key is the XOR of the hashes of its words, each taken with its place, so that
lines with an equal key have the same words in the same order. Without some word, all later
ones move up by a place; a running XOR of what each move changes gives the keys of all
variants in one pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.storage import new_run_dir

MIN_WORDS = 5


def _line_words(line: Column) -> Column:
    line = F.lower(line)
    for blank in "\t\r\f\v":
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _halves(words: Column) -> Column:
    """Keys of both halves, as one of two equally long lines and as the longer by one word."""
    n = F.size(words)
    keys = []
    for shorter in (n, n - 1):
        half = F.floor(shorter / 2).cast("int")
        keys.append(F.xxhash64(shorter, F.lit("first"), F.slice(words, 1, half)))
        keys.append(F.xxhash64(shorter, F.lit("last"), F.slice(words, n - half + 1, half)))
    return F.array(*keys)


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _running_xor(numbers: Column) -> Column:
    """The XOR of all numbers up to each one, in blocks so that long lines aren't copied word by word."""
    zero, size = F.lit(0).cast("long"), 64

    def last(done: Column) -> Column:
        return F.coalesce(F.get(done, F.size(done) - 1), zero)

    def running(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<long>"), lambda done, x: F.concat(done, F.array(_xor(last(done), x))))

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(zero), running(F.transform(blocks, last)))
        return F.flatten(_with(before, lambda b: F.transform(blocks, lambda block, k: F.transform(block, lambda x: _xor(x, F.get(b, k))))))

    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(size))
    cut = F.transform(starts, lambda start: running(F.slice(numbers, start, size)))
    return F.when(F.size(numbers) <= size, running(numbers)).otherwise(_with(cut, joined))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it's used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _neighbourhood(words: Column) -> Column:
    """(key, left_out, seeks_line) of the line and of each variant without one word.

    A variant counts twice: against whole lines, which lack just that word, and against
    variants that leave out the word at the same place, where another one stands.
    """
    none = F.lit(-1)

    def entry(place: Column, key: Column, left_out: Column, seeks_line: bool = False) -> Column:
        return F.struct(F.xxhash64(place, key).alias("key"), left_out.alias("left_out"), F.lit(seeks_line).alias("seeks_line"))

    def entries(line: Column) -> Column:
        total, moved = line["total"], line["moved"]
        all_moved = F.get(moved, F.size(moved) - 1)
        gaps = F.transform(line["placed"], lambda word: _xor(total, word))
        without = F.zip_with(gaps, moved, lambda gap, before: _xor(gap, _xor(all_moved, before)))
        return F.concat(
            F.array(entry(none, total, none)),
            F.transform(without, lambda key, i: entry(none, key, i, True)),
            F.transform(gaps, lambda key, i: entry(i, key, i)),
        )

    def summed(placed: Column) -> Column:
        moves = F.zip_with(placed, F.transform(words, lambda w, i: F.xxhash64(i - 1, w)), _xor)
        total = F.aggregate(placed, F.lit(0).cast("long"), _xor)
        return F.struct(placed.alias("placed"), total.alias("total"), _with(moves, _running_xor).alias("moved"))

    return _with(_with(F.transform(words, lambda w, i: F.xxhash64(i, w)), summed), entries)


def _leaving_out(words: Column, place: Column) -> Column:
    rest = F.concat(F.slice(words, 1, F.greatest(place, F.lit(0))), F.slice(words, place + 2, F.size(words)))
    return F.when(place < 0, words).otherwise(rest)


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Each line that an earlier one repeats: ``doc_id``, ``line``, ``kept_doc_id``, ``kept_line``, ``edits``.

    Lines are numbered from 0 and ordered by document, then number. Letter case and the
    width of white space don't count. ``kept_*`` names the earliest equal line (``edits``
    0) or, for a first occurrence, the earliest line within one word (1). Lines of fewer
    than ``min_words`` words only repeat equal ones, as one word makes much of them. Lines
    without words never count as repeated; NULL and empty texts have none.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "line_dedup")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "words"))
    lines = lines.withColumn("words", _line_words(F.col("words"))).where(F.size("words") > 0)
    halves = F.when(F.size("words") >= min_words, _halves(F.col("words")))
    lines.select(
        "doc_id", "line", F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b"), halves.alias("halves")
    ).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    place = F.struct("doc_id", "line")
    lines.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line", "halves")).alias("first")).select(
        "a", "b", F.struct("first.doc_id", "first.line").alias("first"), "first.halves"
    ).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    halves = distinct.select("a", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high").select("half")
    suspects = halves.join(shared, "half", "left_semi").select("first").distinct()
    by_doc = suspects.groupBy("first.doc_id").agg(F.collect_set("first.line").alias("numbers"))
    found = texts.join(by_doc, "doc_id").select("doc_id", F.split("text", "\n", -1).alias("all"), F.explode("numbers").alias("line"))
    words = _line_words(F.get("all", F.col("line")))
    # Stored, so that no later expression works out the words of a line once per word.
    found.select(F.struct("doc_id", "line").alias("first"), words.alias("words")).write.parquet(f"{folder}/suspects")
    suspects = spark.read.parquet(f"{folder}/suspects")

    keys = suspects.select("first", F.inline(_neighbourhood(F.col("words"))))
    earliest = keys.groupBy("key").agg(
        F.min(F.when(F.col("left_out") >= 0, F.struct("first", "left_out"))).alias("variant"),
        F.min(F.when(F.col("left_out") < 0, F.struct("first", "left_out"))).alias("line"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = (
        keys.join(earliest.where("n > 1"), "key")
        .select("first", "left_out", F.when(F.col("seeks_line"), F.col("line")).otherwise(F.col("variant")).alias("other"))
        .where("other.first < first")
    )
    mine = suspects.select("first", F.col("words").alias("own"))
    theirs = suspects.select(F.col("first").alias("other_first"), F.col("words").alias("other_words"))
    near = (
        pairs.select("first", "left_out", F.col("other.first").alias("other_first"), F.col("other.left_out").alias("other_out"))
        .join(mine, "first")
        .join(theirs, "other_first")
        .where(_leaving_out(F.col("own"), F.col("left_out")) == _leaving_out(F.col("other_words"), F.col("other_out")))
        .groupBy("first")
        .agg(F.min("other_first").alias("near"))
    )
    firsts = distinct.select("a", "b", "first").join(near, "first", "left")
    kept = F.when(place == F.col("first"), F.col("near")).otherwise(F.col("first"))
    return (
        lines.select("doc_id", "line", "a", "b")
        .join(firsts, ["a", "b"])
        .select("doc_id", "line", kept.alias("kept"), (place == F.col("first")).cast("int").alias("edits"))
        .where("kept is not null")
        .select(
            F.col("doc_id").alias(id_column), "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"), "edits"
        )
    )


def drop_lines(
    docs: DataFrame, repeated: DataFrame, id_column: str = "doc_id", text_column: str = "text", short_line_documents: int = 1
) -> DataFrame:
    """``docs`` without these lines; documents of which no words are left go as well.

    ``repeated`` is a result of ``repeated_lines``. Lines of fewer than ``MIN_WORDS`` words, such as
    ``Yes.`` or ``return x``, only go if they repeat in at least ``short_line_documents`` documents.
    Documents that had no words to begin with stay, and so do all other columns, of whatever names.
    """
    kept = ["kept_doc_id", "kept_line"]
    documents = repeated.groupBy(*kept, id_column).agg(F.collect_set("line").alias("lines"))
    common = documents.groupBy(*kept).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= short_line_documents).select(*kept, F.lit(True).alias("common"))
    numbered = documents.join(common, kept, "left").select(F.col(id_column).alias("id"), F.explode("lines").alias("line"), F.coalesce("common", F.lit(False)).alias("common"))
    gone = numbered.groupBy("id").agg(
        F.collect_set("line").alias("all"), F.collect_set(F.when(F.col("common"), F.col("line"))).alias("common")
    ).select("id", F.struct("all", "common").alias("gone"))

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    joined = docs.select(row).join(gone, F.col(f"row.`{id_column}`") == F.col("id"), "left")
    text = F.col(f"row.`{text_column}`")

    def stays(line: Column, k: Column) -> Column:
        short = F.size(_line_words(line)) < MIN_WORDS
        return ~F.array_contains("gone.all", k) | (short & ~F.array_contains("gone.common", k))

    left = F.array_join(F.filter(F.split(text, "\n", -1), stays), "\n")
    changed = joined.withColumn("left", F.when(F.col("gone").isNull(), text).otherwise(left))
    changed = changed.where(F.col("gone").isNull() | F.col("left").rlike(r"\S"))
    return changed.select(*[(F.col("left") if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
