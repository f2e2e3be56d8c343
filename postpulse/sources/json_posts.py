"""Posts delivered as JSON: gzip text files with one object per line.

Lines are turned into raw records of the same shape as those of the CSV archives, so that
every later step works on both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.raw import RAW_FIELDS, number_records

JSON_SUFFIX = ".jsonl.gzip"

#: Raw field -> field of the JSON object. Raw fields without one are empty.
JSON_FIELDS: dict[str, str] = {
    "userid": "user_id", "location": "location", "followers": "user_followers", "tweetid": "tweet_id",
    "tweetcreatedts": "created_at", "retweetcount": "retweet_count", "text": "text", "language": "lang",
    "favorite_count": "like_count",
}

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json_lines(spark: SparkSession, root: str | Sequence[str], suffix: str = JSON_SUFFIX) -> DataFrame:
    """Every line of the archives under ``root``: source_file, line_no (from 1) and line. Unreadable archives give none."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*" + suffix)
    lines = reader.option("ignoreCorruptFiles", True).text(root if isinstance(root, str) else list(root))
    return number_records(lines.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")))


def raw_records_of(lines: DataFrame) -> DataFrame:
    """The raw record of every line: source_file, line_no, line, the 18 raw fields, and is_object.

    ``is_object`` is false for lines that are anything but one complete JSON object. Numbers keep the
    digits of the line; a missing or null field is the empty string. Tags are listed as ['a', 'b'].

    The parser stops after the first object of a line. So each line is parsed as a field of a
    larger object, whose next field must follow: the line's hash, which no line can hold.
    """
    fields = ", ".join(f"{name}: string" for name in JSON_FIELDS.values())
    end = F.xxhash64("line").cast("string")
    wrapped = F.concat(F.lit('{"line":'), "line", F.lit(',"end":"'), end, F.lit('"}'))
    parsed = lines.select("*", F.explode(F.array(F.from_json(wrapped, f"line struct<{fields}, hashtags: array<string>>, end string", _STRICT))).alias("_parsed"))
    listed = F.transform(F.filter("_parsed.line.hashtags", lambda tag: tag.isNotNull()), lambda tag: F.concat(F.lit("'"), tag, F.lit("'")))
    known = {raw: F.coalesce(F.col(f"_parsed.line.{name}"), F.lit("")) for raw, name in JSON_FIELDS.items()}
    known["hashtags"] = F.concat(F.lit("["), F.coalesce(F.array_join(listed, ", "), F.lit("")), F.lit("]"))
    return parsed.select(
        "source_file", "line_no", "line", *[known.get(name, F.lit("")).alias(name) for name in RAW_FIELDS],
        F.coalesce(F.col("_parsed.line").isNotNull() & (F.col("_parsed.end") == end), F.lit(False)).alias("is_object"),
    )
