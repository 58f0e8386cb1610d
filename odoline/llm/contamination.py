"""Passages of benchmark items inside documents, found with a positional index.

The index keeps the terms of every document by position, as 64-bit hashes.
Each window of an item is sought by its rarest terms.  Their posting lists,
where each of them stands in which document, are stored as a table; shifted
back by the terms' places in the item, two that agree on where the item would
begin give an alignment.  Only the words there are compared one by one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odoline.llm.batches import whole_text
from odoline.sources.tables import write_scratch

# What separates words once A-Z are lower-cased: all ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Terms that each window is sought by, and how many of them have to be in place.
# One may be missing, so that passages with a changed word are found too.
RARE_TERMS = 3
IN_PLACE = 2


def terms_of(text: Column) -> Column:
    """The words of a text in order, as hashes."""
    words = F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), SEPARATORS)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def positional_index(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """The terms of every text by position, written as a table: ``key``, row, terms and their number.

    ``row`` tells texts apart even where keys repeat.
    """
    text = whole_text(column)
    terms = docs.select(key, F.xxhash64(key, text).alias("row"), terms_of(text).alias("terms"))
    return write_scratch(terms.withColumn("n_words", F.size("terms").cast("bigint")), "positions")


def _postings(index: DataFrame) -> DataFrame:
    return index.select("row", F.posexplode("terms").alias("position", "term"))


def rare_terms(items: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """The places of each item's terms that are among the rarest of some window: item, n_terms, place, term, needed."""
    vocabulary = write_scratch(items.select(F.explode("terms").alias("term")).distinct(), "vocabulary")
    counts = _postings(index).join(vocabulary, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    width = F.least(F.lit(window), F.size("terms"))
    windows = items.select(
        "item", "terms", F.size("terms").alias("n_terms"), width.alias("width"), F.explode(F.sequence(F.lit(0), F.size("terms") - width)).alias("first")
    )
    places = windows.select(
        "item", "n_terms", "first", "width", "terms",
        F.explode(F.sequence(F.col("first"), F.col("first") + F.col("width") - 1)).alias("place"),
    ).select("item", "n_terms", "first", "width", "place", F.get("terms", F.col("place")).alias("term"))
    rarest = Window.partitionBy("item", "first").orderBy(F.coalesce("n", F.lit(0)), "term", "place")
    ranked = places.join(counts, "term", "left").withColumn("rank", F.row_number().over(rarest))
    return ranked.where(F.col("rank") <= RARE_TERMS).select(
        "item", "n_terms", "place", "term", F.least(F.lit(IN_PLACE), F.col("width")).alias("needed")
    ).distinct()


def posting_lists(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Where each of the ``terms`` stands, written as a table: term, row and positions, a list for each document."""
    standing = _postings(index).join(terms, "term").groupBy("term", "row").agg(F.collect_list("position").alias("positions"))
    return write_scratch(standing, "postings")


def _most_in_window(same: Column, width: Column) -> Column:
    """The largest number of true values in any ``width`` neighbours."""
    within = lambda first: F.size(F.filter(F.slice(same, first, width), lambda x: x))
    return F.array_max(F.transform(F.sequence(F.lit(1), F.size(same) - width + 1), within))


def _runs(same: Column, least: Column) -> Column:
    """Spans of consecutive true values, at least ``least`` long, as structs of start and end."""
    spans = F.expr("CAST(array() AS array<struct<start: int, end: int>>)")
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("run"), spans.alias("spans"))
    span = lambda s: F.array(F.struct((s["at"] - s["run"]).alias("start"), s["at"].alias("end")))
    closed = lambda s: F.when(s["run"] >= least, F.concat(s["spans"], span(s))).otherwise(s["spans"])
    step = lambda s, x: F.struct(
        (s["at"] + 1).alias("at"), F.when(x, s["run"] + 1).otherwise(0).alias("run"),
        F.when(x, s["spans"]).otherwise(closed(s)).alias("spans"),
    )
    return F.aggregate(same, start, step, closed)


def find_passages(index: DataFrame, benchmark: DataFrame, item_key: str, window: int = 13, near: float = 0.8) -> DataFrame:
    """Where items occur: row, item key, phrases, words_in_place and kind.

    ``phrases`` are spans of document words that hold ``window`` or more
    consecutive words of the item (all of a shorter item).  An alignment
    without one is of kind 'near' when some window still has the share
    ``near`` of its words in place; others are left out.  ``words_in_place``
    is the most that a window has.  Items without words match nothing.
    """
    items = benchmark.select(F.col(item_key).alias("item_key"), terms_of(whole_text()).alias("terms"))
    items = items.where(F.size("terms") > 0).distinct().withColumn("item", F.xxhash64("item_key", "terms"))
    items = write_scratch(items, "items")
    sought = write_scratch(rare_terms(items, index, window), "sought")
    lists = posting_lists(index, sought.select("term").distinct())
    begins = lists.join(sought, "term").select(
        "row", "item", "n_terms", "needed", F.explode(F.transform("positions", lambda p: p - F.col("place"))).alias("begin")
    )
    aligned = begins.groupBy("row", "item", "n_terms", "needed", "begin").count().where("count >= needed")
    # The words at each alignment are cut out at once, so that no copy of the whole text travels with it.
    outside = F.greatest(-F.col("begin"), F.lit(0))
    words = F.slice("terms", F.col("begin") + outside + 1, F.greatest(F.col("n_terms") - outside, F.lit(0)))
    cut = aligned.join(index.select("row", "terms"), "row").select("row", "item", "begin", outside.alias("outside"), words.alias("words"))
    both = cut.join(items, "item")
    same = F.transform("terms", lambda t, i: F.coalesce(F.get("words", i - F.col("outside")) == t, F.lit(False)))
    compared = both.select("row", "item_key", "begin", F.least(F.lit(window), F.size("terms")).alias("width"), same.alias("same"))
    spans = F.transform(
        _runs(F.col("same"), F.col("width")),
        lambda s: F.struct((s["start"] + F.col("begin")).alias("start"), (s["end"] + F.col("begin")).alias("end")),
    )
    found = compared.select(
        "row", "item_key", "width", spans.alias("phrases"), _most_in_window(F.col("same"), F.col("width")).alias("words_in_place")
    )
    kind = F.when(F.size("phrases") > 0, "phrase").when(F.col("words_in_place") >= F.col("width") * near, "near")
    return found.select("row", F.col("item_key").alias(item_key), "phrases", "words_in_place", kind.alias("kind")).where("kind IS NOT NULL")


def _covered(spans: Column) -> Column:
    """Words inside any of the spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda s, x: F.struct(
        (s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["end"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], x["end"]).alias("end"),
    )
    return F.aggregate(F.sort_array(spans), start, step, lambda s: s["n"])


def contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id", window: int = 13
) -> DataFrame:
    """For every document: ``key``, n_words, n_hit, items and near_items (keys as sorted text) and contaminated.

    ``n_hit`` counts the words inside passages that the document shares with
    items; a document is contaminated when they are at least a twentieth of
    its words.  ``near_items`` occur only with a few words changed, which doesn't
    count as a hit.  NULL and empty texts have no words and are clean; repeated
    rows each get their result.
    """
    index = positional_index(docs, key)
    name = F.col(item_key).cast("string")
    named = lambda kind: F.sort_array(F.collect_set(F.when(F.col("kind") == kind, name)))
    by_row = find_passages(index, benchmark, item_key, window).groupBy("row").agg(
        _covered(F.flatten(F.collect_list("phrases"))).alias("hit"),
        named("phrase").alias("found"), named("near").alias("almost"),
    )
    nothing = F.expr("CAST(array() AS array<string>)")
    n_hit = F.coalesce("hit", F.lit(0)).cast("bigint")
    return index.drop("terms").join(by_row, "row", "left").select(
        key, "n_words", n_hit.alias("n_hit"),
        F.coalesce("found", nothing).alias("items"),
        F.coalesce(F.array_except("almost", "found"), nothing).alias("near_items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
