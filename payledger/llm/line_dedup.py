"""Removal of repeated and nearly repeated lines with an exact set-similarity join.

A line is the set of its lower-case words, and two lines match at a Jaccard similarity of 0.8. Everything
runs in DataFrame expressions. Words are 32-bit hashes; the chance that this changes the verdict on a
pair is about one in ten million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.sources.store import materialize

#: Similarity 4/5: two sets match when overlap * 9 >= 4 * (size + size).
KEEP, OF = 4, 5
#: Lines of this many words get parities of two parts, and of four.
LONG, VERY_LONG = 64, 192
PARITIES = ("parity", "negative", "odd", "negative_odd")
#: Rarity is looked up in a table of this many places, a power of two; a word gets the count of the most frequent word in its place.
RARITY_PLACES = 131_072
#: The ids in up to this many pairs are broadcast to pick out their lines; more are joined with a shuffle.
BROADCAST_PAIRS = 1_000_000


def _words(line: Column) -> Column:
    spaced = F.lower(line)
    for space in "\t\r\f\v":  # faster than one translate()
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.sort_array(F.array_distinct(F.transform(F.array_remove(F.split(spaced, " "), ""), lambda w: F.hash(w))))


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """One row per distinct set of words, at its first place, with its size and parities; lines without words stay apart."""
    # The plain posexplode would make Spark split every text three times, to filter out empty arrays first.
    lines = documents.where("text is not null").select(
        F.col("doc_id").alias("doc"), F.xxhash64("text").alias("body"), F.posexplode_outer(F.split("text", "\n")).alias("line", "_text")
    ).select("doc", "body", "line", _words(F.col("_text")).alias("words"))
    blank = F.when(F.size("words") == 0, F.xxhash64("doc", "body", "line"))
    first = lines.groupBy(
        F.coalesce(blank, F.xxhash64("words")).alias("k1"), F.coalesce(blank, F.xxhash64(F.lit(1), "words")).alias("k2")
    ).agg(F.min(F.struct("doc", "body", "line", "words")).alias("first"))
    return first.select((F.monotonically_increasing_id() + 1).alias("id"), "first.*").select(
        "*", F.size("words").alias("size"), *_parities()
    )


def _parities() -> list[Column]:
    """Bits set where an odd number of words fall: ``parity`` for all words, the others for parts of a long line's words.

    In 64 places the words of two long lines look alike by chance. ``negative`` covers the words with a negative
    hash, which makes 128 places; ``odd`` and ``negative_odd`` halve both parts again, by another bit.
    """

    def parity(words: Column) -> Column:
        bit = F.lit(1).cast("bigint")
        return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", bit, w)))

    def is_odd(word: Column) -> Column:
        return word.bitwiseAND(F.lit(1 << 20)) != 0

    size, words = F.size("words"), F.col("words")
    return [
        parity(words).alias("parity"),
        F.when(size >= LONG, parity(F.filter(words, lambda w: w < 0))).alias("negative"),
        F.when(size >= VERY_LONG, parity(F.filter(words, lambda w: (w >= 0) & is_odd(w)))).alias("odd"),
        F.when(size >= VERY_LONG, parity(F.filter(words, lambda w: (w < 0) & is_odd(w)))).alias("negative_odd"),
    ]


def _may_match() -> Column:
    """Whether sizes and parities of rows ``a`` and ``b`` allow a match.

    The parities differ in no more places than the lines differ in words, and so do those of all parts together.
    """
    every, negative, odd, negative_odd = (F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}")) for c in PARITIES)
    halves = (negative, every.bitwiseXOR(negative))
    quarters = (odd, halves[1].bitwiseXOR(odd), negative_odd, negative.bitwiseXOR(negative_odd))
    # A part that one of the lines lacks makes the sum null.
    differ = F.coalesce(*(sum(map(F.bit_count, parts[1:]), F.bit_count(parts[0])) for parts in (quarters, halves, (every,))))
    return (F.least("a.size", "b.size") * OF >= F.greatest("a.size", "b.size") * KEEP) & (
        differ * (KEEP + OF) <= F.col("a.size") + F.col("b.size")
    )


def _matching(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Of pairs ``a``, ``b`` of line ids, the later line of each pair that truly matches."""
    pairs = materialize(pairs.sparkSession, pairs.distinct(), "line-pairs")
    ids = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id")
    ids = F.broadcast(ids) if pairs.count() <= BROADCAST_PAIRS else ids
    lines = lines.join(ids, "id", "left_semi")
    for side in ("a", "b"):
        place = F.struct("doc", "body", "line").alias(f"place_{side}")
        pairs = pairs.join(lines.select(F.col("id").alias(side), F.col("words").alias(f"words_{side}"), place), side)
    overlap = F.size(F.array_intersect("words_a", "words_b"))
    sizes = F.size("words_a") + F.size("words_b")
    later = F.when(F.col("place_a") > F.col("place_b"), F.col("a")).otherwise(F.col("b"))
    return pairs.where(overlap * (KEEP + OF) >= sizes * KEEP).select(later.alias("id")).distinct()


def _close_lines(lines: DataFrame) -> DataFrame:
    """Pairs of each line with the first line that has the same two lowest, or two highest, word hashes.

    Edited copies of one line nearly all meet here, at one pair per copy.
    """
    size = F.size("words")
    ends = F.array(
        F.xxhash64(F.lit(1), F.get("words", F.lit(0)), F.get("words", F.lit(1))),
        F.xxhash64(F.lit(2), F.get("words", size - 1), F.get("words", size - 2)),
    )
    keyed = lines.select("id", "size", *PARITIES, F.struct("doc", "body", "line", "id", "size", *PARITIES).alias("place"), F.explode(ends).alias("key"))
    first = keyed.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first.*")
    pairs = keyed.drop("place").alias("a").join(first.alias("b"), "key").where((F.col("a.id") != F.col("b.id")) & _may_match())
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _rarity(lines: DataFrame) -> Column:
    """A constant array of word counts, looked up by a word's place."""
    counts = lines.select(F.explode("words").alias("word")).groupBy("word").count()
    places = counts.groupBy(_place(F.col("word")).alias("place")).agg(F.max("count").alias("n")).collect()
    table = {r.place: r.n for r in places}
    return F.split(F.lit(",".join(str(table.get(i, 0)) for i in range(RARITY_PLACES))), ",").cast("array<bigint>")


def _place(word: Column) -> Column:
    return word.bitwiseAND(F.lit(RARITY_PLACES - 1))


def _similar_lines(lines: DataFrame, removed: DataFrame) -> DataFrame:
    """Pairs that pass the prefix, length and positional filters, with at least one line not yet removed.

    Words are ordered from rare to frequent. Two matching lines share one of their first
    ``size - ceil(0.8 * size) + 1`` words, and the words from the first shared one on must suffice for the
    overlap. A word that occurs once in all lines is shared by none. Removed lines carry a negative id, so both sides of the join are the same rows and are shuffled once.
    """
    rarity, size = _rarity(lines), F.col("size")
    ordered = F.sort_array(F.transform("words", lambda w: F.get(rarity, _place(w)) * F.lit(1 << 32) + w))
    prefix = F.slice(ordered, 1, size - F.ceil(size * KEEP / OF).cast("int") + 1)
    # The prefix is cut before the join, so that no other words are shuffled.
    short = lines.select("id", "size", *PARITIES, prefix.alias("prefix"))
    keyed = short.join(removed.withColumn("gone", F.lit(True)), "id", "left").select(
        F.when(F.col("gone"), -F.col("id")).otherwise(F.col("id")).alias("id"),
        "size", *PARITIES, F.posexplode_outer("prefix").alias("at", "word"),
    )
    # The upper half of an ordered word is its rarity, less one for a negative hash; the lower half tells words apart.
    keyed = keyed.where(F.col("word") >= 3 << 31).withColumn("word", F.col("word").bitwiseAND(F.lit((1 << 32) - 1)))
    a, b = keyed.alias("a"), keyed.alias("b")
    sizes = F.col("a.size") + F.col("b.size")
    shared = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    fits = (shared * (KEEP + OF) >= sizes * KEEP) & _may_match()
    open_pair = (F.col("a.id") > F.col("b.id")) & (F.greatest("a.id", "b.id") > 0)
    pairs = a.join(b, (F.col("a.word") == F.col("b.word")) & open_pair & fits)
    return pairs.select(F.abs("a.id").alias("a"), F.abs("b.id").alias("b"))


def _kept_lines(lines: DataFrame) -> DataFrame:
    """Per document, ``kept``: a flag for every line up to the last one in ``lines``, and their number."""
    before = F.lag("line", 1, -1).over(Window.partitionBy("doc", "body").orderBy("line"))
    gaps = lines.select("doc", "body", F.struct("line", (F.col("line") - before - 1).alias("gap")).alias("at"))
    found = gaps.groupBy("doc", "body").agg(F.sort_array(F.collect_list("at")).alias("at"))
    flags = F.flatten(F.transform("at", lambda x: F.array_append(F.array_repeat(F.lit(False), x["gap"]), F.lit(True))))
    return found.select("doc", "body", flags.alias("_kept"), F.size("at").alias("_n_kept"))


def dedup_lines(documents: DataFrame) -> DataFrame:
    """Remove every line that matches a line before it, in order of doc_id and position.

    Lines without words stay. A null text stays null, and a text that loses all its lines is empty. Rows
    equal in doc_id and text count as one document. Adds ``n_lines`` and ``n_removed``; input columns of
    these names are replaced, all others are kept.
    """
    spark = documents.sparkSession
    every = materialize(spark, _distinct_lines(documents), "lines")
    lines = every.where(F.size("words") > 0)
    removed = materialize(spark, _matching(_close_lines(lines), lines), "removed-lines")
    similar = materialize(spark, _matching(_similar_lines(lines, removed), lines), "removed-lines")
    removed = removed.union(similar).distinct()
    kept = _kept_lines(every.join(removed, "id", "left_anti"))

    carried = documents.drop("n_lines", "n_removed")
    # The document travels as one column, so that its own column names can't clash with those used here.
    row, text = F.col("row"), F.col("row")["text"]
    same = row["doc_id"].eqNullSafe(F.col("doc")) & (F.xxhash64(text) == F.col("body"))
    parts = F.split(text, "\n")
    rest = F.coalesce(F.array_join(F.zip_with(parts, "_kept", lambda line, keep: F.when(keep, line)), "\n"), F.lit(""))
    return carried.select(F.struct("*").alias("row")).join(kept, same, "left").select(
        *((F.when(text.isNotNull(), rest) if c == "text" else row[c]).alias(c) for c in carried.columns),
        F.coalesce(F.size(parts), F.lit(0)).cast("bigint").alias("n_lines"),
        F.when(text.isNull(), 0).otherwise(F.size(parts) - F.coalesce("_n_kept", F.lit(0))).cast("bigint").alias("n_removed"),
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line already says."""
    return dedup_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
