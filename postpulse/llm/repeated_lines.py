"""Removes lines that repeat an earlier line of the corpus, exactly or with one edit.

Exact repeats are found by hash. Lines one edit apart meet in the deletion neighbourhood:
each line gives all its variants with one character left out as hashed keys, and two
lines within one edit share such a key. As a whole neighbourhood has as many variants as
a line has characters, two filters without loss come first. An edit leaves one end of a
line as it was, so only lines that share a long end with another line go on; and it
touches one block of 32 characters, so only blocks whose surroundings equal those of
another line's block give variants. Every match is verified by its edit distance.

All of it is DataFrame work: rows stay small, and texts are only read, never grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.plans.workspace import materialize

#: Shorter lines, such as list marks and single words, repeat by chance and stay unless the caller says otherwise.
EXACT_CHARS = 10
#: Shorter lines go only if they repeat exactly: one edit can make another statement of them.
MIN_CHARS = 30
BLOCK = 32
#: A key with more than this share of all rows is hot. There are fewer than 1000 such keys, which every task gets.
HOT_SHARE = 0.001
#: Rows of 64 bits in the table that tells tasks which lines are candidates: 67 million bits, however many candidates there are.
FILTER_ROWS = 1 << 20


def without_repeated_lines(docs: DataFrame, exact_chars: int = EXACT_CHARS, near_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with repeated lines taken out of ``text``.

    A line of at least ``exact_chars`` (or ``near_chars``, if that is less) characters goes if an equal line stands earlier: in
    a document with a smaller doc_id, or further up in the same one. Of two lines of at
    least ``near_chars`` characters the later one also goes if they are within a single edit
    (a character put in, left out or replaced). With both bounds 0 every line takes part,
    blank ones too. Lines end with a newline; the others stay
    as they are, in their order. A text whose lines all go becomes empty, and
    null stays null. Rows with a null doc_id come first; rows with the same doc_id and
    text are one document and are treated alike. An empty table stays empty.
    """
    return mark_repeated_lines(docs, exact_chars, near_chars).select("row.*")


def mark_repeated_lines(docs: DataFrame, exact_chars: int = EXACT_CHARS, near_chars: int = MIN_CHARS) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` with its new text, and the number of lines it lost, ``n_removed``."""
    lines = _lines(docs, min(exact_chars, near_chars), near_chars)
    occurrences = materialize(lines.drop("line"), "lines")
    near = materialize(_near_earlier(lines.filter(F.length("line") >= near_chars), occurrences), "near-lines")

    lines = occurrences.groupBy("hash", "head").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
    lines = lines.join(near.withColumn("near", F.lit(True)), ["hash", "head"], "left").filter("copies > 1 or near")
    removed = (
        _join_hot_apart(occurrences, lines, ["hash", "head"], "inner")
        .filter(F.col("near").isNotNull() | (F.col("place") != F.col("first")))
        .groupBy("place.doc_id", "place.text_hash")
        .agg(F.collect_set("place.line").alias("removed"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("own_hash"))
    joined = rows.join(removed, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, k: ~F.array_contains("removed", k)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(F.col("row").withField("text", text).alias("row"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def _join_hot_apart(rows: DataFrame, keys: DataFrame, on: list[str], how: str) -> DataFrame:
    """``rows`` joined with ``keys``, which has each key once and its number of rows as ``copies``.

    The rows of hot keys stay where they are, so that no task gets all rows of one key.
    """
    hot = F.col("copies") > F.lit(HOT_SHARE * rows.count())
    few, others = keys.filter(hot), keys.filter(~hot)
    return rows.join(F.broadcast(few), on, how).union(rows.join(F.broadcast(few), on, "left_anti").join(others, on, how))


def _lines(docs: DataFrame, least: int, near_chars: int) -> DataFrame:
    """The lines that take part: ``place``, the line itself, and hashes of it and of its ends.

    ``hash`` and ``head`` together tell lines apart. The compared ends have half of
    ``near_chars`` characters, twice, four times as many ..., at most half the line; a line at
    the lower bound of such a class also gives the ends of the class below, for partners that
    are one character shorter. Lines that only count when they repeat exactly have no ends.
    """
    place = F.struct("doc_id", F.xxhash64("text").alias("text_hash"), F.col("number").alias("line"))
    lines = docs.select("doc_id", "text", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    n, smallest = F.col("n"), max(1, near_chars // 2)
    lines = lines.withColumn("n", F.length("line")).filter(n >= least)
    doubled = F.lit(smallest) * F.pow(F.lit(2), F.floor(F.log2(n / (2 * smallest)) + 1e-9)).cast("int")
    # lines of less than two characters have empty ends
    size = F.when(n >= 2 * smallest, doubled).otherwise(0 if near_chars < 2 else smallest)

    def ends(size: Column) -> list[Column]:
        return [F.xxhash64(size, F.substring("line", F.lit(1), size)), F.xxhash64(-size, F.substring("line", -size, size))]

    lines = lines.withColumn("size", size.cast("int"))
    size = F.col("size")
    own, below = F.array(*ends(size)), F.array(*ends((size / 2).cast("int")))
    both = (n == 2 * size) & (size > (0 if near_chars < 2 else smallest))
    return lines.select(
        place.alias("place"),
        "line",
        F.xxhash64("line").alias("hash"),
        F.xxhash64("n", F.substring("line", F.lit(2), F.greatest(size, F.lit(15)))).alias("head"),
        F.when(n < near_chars, F.array().cast("array<bigint>")).when(both, F.concat(own, below)).otherwise(own).alias("ends"),
    )


def _sharing(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key another line has too."""
    keys = rows.groupBy(key).agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.count(F.lit(1)).alias("copies"))
    return _join_hot_apart(rows, keys.filter("low < high").select(key, "copies"), [key], "left_semi")


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key``, a 64-bit hash, is among the ``wanted``, and a few others that share a bit with one.

    Every task gets the table of bits, so that rows with long texts are sorted out before a join shuffles them.
    """
    part, bit = F.pmod(key, F.lit(FILTER_ROWS)), F.shiftrightunsigned(key, 58).cast("int")
    bits = wanted.groupBy(part.alias("part")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return rows.withColumn("part", part).join(F.broadcast(bits), "part").filter(F.getbit("bits", bit) == 1).drop("part", "bits")


def _near_earlier(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Those of the lines (hash, head) that have another line within one edit standing earlier."""
    ends = occurrences.select("hash", "head", "place", F.explode("ends").alias("end"))
    # each candidate is read where it stands first, so a common line is one row here
    candidates = _sharing(ends, "end").groupBy("hash", "head").agg(F.min("place").alias("place"))
    candidates = materialize(candidates.select(F.xxhash64("hash", "place").alias("first_place")), "line-candidates")
    texts = likely_among(lines.withColumn("first_place", F.xxhash64("hash", "place")), candidates, "first_place")
    # Spark would move a semi join below the filter; copies that an inner join makes end in the next step
    texts = texts.join(candidates, "first_place")
    lines = texts.groupBy("hash", "head").agg(F.min(F.struct("place", "line")).alias("first")).select("hash", "head", "first.*")

    # A block is compared as it stands, and as the block of a line that has one more character in it.
    n = F.length("line")
    at = F.col("block") * BLOCK
    blocks = lines.select("*", F.explode(F.sequence(F.lit(0), F.floor(n / BLOCK).cast("int"))).alias("block"))

    def cut(size: int) -> Column:
        return F.struct(
            F.lit(size == BLOCK).alias("whole"),
            F.substring("line", at + 1, F.lit(size)).alias("chars"),
            F.xxhash64("block", F.substring("line", F.lit(1), at), F.lit("\n"), F.substring("line", at + size + 1, n)).alias("around"),
        )

    blocks = blocks.select("hash", "head", "place", F.explode(F.array(cut(BLOCK), cut(BLOCK - 1))).alias("cut"))
    blocks = materialize(blocks.select("hash", "head", "place", "cut.*"), "line-blocks")
    chars = F.col("chars")
    deletions = F.transform(
        F.sequence(F.lit(1), F.length(chars)),
        lambda k: F.struct(k.alias("left_out"), F.concat(F.substring(chars, F.lit(1), k - 1), F.substring(chars, k + 1, F.lit(BLOCK))).alias("rest")),
    )
    itself = F.array(F.struct(F.lit(0).alias("left_out"), chars.alias("rest")))
    variants = (
        _sharing(blocks, "around")
        .select("*", F.explode(F.when(F.col("whole") & (F.length(chars) > 0), deletions).otherwise(itself)).alias("variant"))
        .select("hash", "head", "place", "chars", "variant.left_out", F.xxhash64("around", "variant.rest").alias("key"))
    )
    # Lines equal but for one replaced character leave out the same place; a line with a character more meets the shorter line itself.
    # Such a group has at most one line for each character that can stand there, times the places.
    own = F.struct("place", "chars")
    alike, group = Window.partitionBy("key", "left_out"), Window.partitionBy("key")
    shorter = F.min(F.when(F.col("left_out") == 0, own)).over(group)
    longer = F.min(F.when(F.col("left_out") > 0, own)).over(group)
    met = variants.withColumns(
        {"replaced": F.min(own).over(alike), "resized": F.when(F.col("left_out") == 0, longer).otherwise(shorter)}
    ).select("hash", "head", "place", "chars", F.explode(F.array("replaced", "resized")).alias("earlier"))
    close = F.levenshtein("chars", "earlier.chars", 1).between(0, 1)
    return met.filter((F.col("earlier.place") < F.col("place")) & close).select("hash", "head").distinct()
