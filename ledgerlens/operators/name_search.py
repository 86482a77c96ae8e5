"""Search for customers by names typed without accents or with slips, through a stored index.

The index files every customer under each run of three letters of the folded name. A search text is
cut into one piece more than the slips allowed, so at least one piece stands unchanged in every
match. Only the customers under the rarest letters of each piece are read and compared.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Letters in an index entry, and folders that entries are spread over.
LETTERS, BUCKETS = 3, 256
ENTRIES, COUNTS, NAMES = "entries", "counts", "names"


def _base_letters() -> tuple[str, str]:
    """Letters that consist of another one and accents, and that other one for each."""
    found = {"đ": "d"}
    for letter in map(chr, range(0xC0, 0xFFFF)):
        parts = [part for part in unicodedata.normalize("NFD", letter) if not unicodedata.combining(part)]
        if parts != [letter] and len(parts) == 1:
            found[letter] = parts[0]
    return "".join(found), "".join(found.values())


def folded(name: Column | str) -> Column:
    """Lower case without accents, trimmed and with single spaces. Korean syllables stay whole."""
    plain = F.regexp_replace(F.translate(F.lower(name), *_base_letters()), r"\p{Mn}", "")
    return F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))


def _bucket(entry: Column | str) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(BUCKETS)).cast("int")


def build_name_index(customers: DataFrame, target: str) -> None:
    """Write the index of all named customers to ``target``, replacing the one there."""
    names = customers.where(F.col("customer_name").isNotNull()).select("customer_id", "customer_name")
    names.write.mode("overwrite").parquet(f"{target}/{NAMES}")
    starts = F.sequence(F.lit(1), F.greatest(F.length("folded") - LETTERS + 1, F.lit(1)))
    entries = names.withColumn("folded", folded("customer_name")).select(
        "*", F.explode(F.array_distinct(F.transform(starts, lambda i: F.substring("folded", i, F.lit(LETTERS))))).alias("entry"))
    (entries.withColumn("bucket", _bucket("entry")).hint("rebalance", "bucket").sortWithinPartitions("bucket", "entry")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/{ENTRIES}"))
    stored = entries.sparkSession.read.parquet(f"{target}/{ENTRIES}")
    stored.groupBy("entry").agg(F.count("*").alias("customers")).write.mode("overwrite").parquet(f"{target}/{COUNTS}")


def _pieces(text: str, slips: int) -> list[str]:
    ends = [len(text) * i // (slips + 1) for i in range(slips + 2)]
    return [text[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)]


def fewest_slips(text: Column, name: Column, slips: int) -> Column:
    """The fewest slips, up to ``slips``, that turn a text into an unbroken piece of a name; else null."""
    lengths = F.sequence(F.greatest(F.length(text) - slips, F.lit(1)), F.length(text) + slips)
    apart = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda start: F.array_min(F.transform(
        lengths, lambda size: F.when(F.levenshtein(text, F.substring(name, start, size), slips) >= 0,
                                     F.levenshtein(text, F.substring(name, start, size), slips)))))
    return F.array_min(apart)


def search_names(spark: SparkSession, target: str, texts: Sequence[str], slips: int = 1) -> DataFrame:
    """``(search_text, customer_id, customer_name, slips)``: the customers whose folded name holds a
    folded search text with at most ``slips`` letters added, left out or replaced.

    A text no longer than ``slips`` finds nothing. Texts with pieces of fewer than three letters are compared
    with all names, since too much would match an index of shorter entries.
    """
    schema = "search_text string, text string, entry string"
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(texts)], "search_text string").select(
        "search_text", folded("search_text").alias("text")).where(F.length("text") > slips).collect()
    entries = {row: [[piece[i:i + LETTERS] for i in range(len(piece) - LETTERS + 1)] for piece in _pieces(row["text"], slips)] for row in asked}
    known = sorted({entry for pieces in entries.values() for piece in pieces for entry in piece})
    counts = dict(map(tuple, spark.read.parquet(f"{target}/{COUNTS}").where(F.col("entry").isin(known)).collect())) if known else {}
    wanted, short = [], []
    for row, pieces in entries.items():
        if not all(pieces):
            short.append((*row, None))
            continue
        rarest = {min(piece, key=lambda entry: counts.get(entry, 0)) for piece in pieces}
        wanted += [(*row, entry) for entry in rarest if entry in counts]
    columns = ["search_text", "text", "customer_id", "customer_name", "folded"]
    stored = spark.read.parquet(f"{target}/{ENTRIES}")
    found = stored.limit(0).select(F.lit("").alias("search_text"), F.lit("").alias("text"), *columns[2:])
    if wanted:
        buckets = [row[0] for row in spark.createDataFrame(wanted, schema).select(_bucket("entry")).distinct().collect()]
        found = stored.where(F.col("bucket").isin(buckets) & F.col("entry").isin([entry for *_, entry in wanted])).join(
            F.broadcast(spark.createDataFrame(wanted, schema)), "entry").select(columns)
    if short:
        names = spark.read.parquet(f"{target}/{NAMES}").withColumn("folded", folded("customer_name"))
        texts_of = F.explode(F.array(*[F.struct(F.lit(given).alias("search_text"), F.lit(text).alias("text")) for given, text, _ in short]))
        found = found.union(names.withColumn("asked", texts_of).select("asked.*", *columns[2:]))
    compared = found.distinct().withColumn("slips", fewest_slips(F.col("text"), F.col("folded"), slips))
    return compared.where("slips is not null").select("search_text", "customer_id", "customer_name", "slips")
