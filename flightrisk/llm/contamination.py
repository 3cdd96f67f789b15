"""Benchmark passages in training documents, found by winnowing.

From every run of WINDOW words, the five-word group with the smallest hash is kept as a
fingerprint.  The choice depends on these words alone, so a run that a document shares
with a benchmark item leaves the same fingerprint in both, and no shared run of WINDOW
words is missed.  Wherever fingerprints meet, the hit is extended to all windows around
it, which must then agree as a whole with a window of an item.  Items shorter than a
window are searched whole.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightrisk.llm.scratch import Scratch

WINDOW = 10
GRAM = 5
PLACES = WINDOW - GRAM + 1

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column | str) -> Column:
    """Words of a text: runs of digits, ASCII letters in lower case and non-ASCII characters."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(lower, _GAPS), "")


def _fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, at, hash) for the winnowed groups of ``texts`` (keys, words).

    Short texts get empty arrays here, as a filter on ``words`` would split every text again.
    """
    group = ", ".join(f"words[i + {k}]" for k in range(GRAM))
    groups = F.expr(f"if(size(words) >= {WINDOW}, transform(sequence(0, size(words) - {GRAM}), i -> xxhash64({group})), array())")

    def lower_of(ahead: str, by: int, column: str) -> Column:
        """The lower of each value and the one ``by`` places ahead in another array, if there is one."""
        return F.expr(f"zip_with({column}, slice({ahead}, {by + 1}, size({ahead})), (x, y) -> if(y < x, y, x))")

    # lowest of 2, of 4 and of PLACES groups from each place on
    lowest = (texts.select(*keys, groups.alias("groups"))
              .select(*keys, "groups", lower_of("groups", 1, "groups").alias("of_two"))
              .select(*keys, "groups", "of_two", lower_of("of_two", 2, "of_two").alias("of_four"))
              .select(*keys, "groups", lower_of("of_two", PLACES - 2, "of_four").alias("lowest"))
              .select(*keys, "groups", F.expr(f"slice(lowest, 1, greatest(size(groups) - {PLACES - 1}, 0))").alias("lowest")))
    # a window adds a fingerprint unless its first lowest group is that of the window before
    return lowest.select(*keys, F.inline(F.expr(f"""if(size(lowest) > 0, transform(
        filter(sequence(0, size(lowest) - 1), i -> i = 0 or lowest[i - 1] != lowest[i] or groups[i - 1] = lowest[i - 1]),
        i -> struct(i + cast(array_position(slice(groups, i + 1, {PLACES}), lowest[i]) as int) - 1 as at, lowest[i] as hash)),
        array())""")))


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) with one row for each row of ``docs``.

    ``items`` has (item_id, text).  ``n_hit`` counts the words of a document that lie in
    any occurrence of ten consecutive words of an item, or of a whole item with fewer;
    ``item_ids`` are the items with such occurrences, in ascending order.  Null texts have
    no words.  Items without an id are left out.  Rows with the same document id share
    their hits; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = scratch.keep(items.where("item_id is not null").select("item_id", words("text").alias("words"))
                         .where(F.size("words") > 0), "items")
    worded = docs.select("doc_id", words("text").alias("words"))
    marks = scratch.keep(_fingerprints(items, "item_id").select("hash").distinct(), "marks")
    # every wording once, with all items that have it, so that a stock phrase multiplies no rows
    windows = scratch.keep(
        items.select("item_id", "words", F.least(F.size("words"), F.lit(WINDOW)).alias("length"),
                     F.explode(F.expr(f"sequence(0, greatest(size(words) - {WINDOW}, 0))")).alias("start"))
        .select("item_id", "length", F.expr("xxhash64(slice(words, start + 1, length))").alias("window"))
        .groupBy("length", "window").agg(F.collect_set("item_id").alias("item_ids")), "windows")

    met = scratch.keep(_fingerprints(worded, "doc_id").join(marks, "hash", "left_semi")
                       .groupBy("doc_id").agg(F.collect_set("at").alias("met")), "met")
    # the ids alone are small enough to be sent to all tasks, so that only texts with hits move
    hit_ids = scratch.keep(met.select(F.col("doc_id").alias("hit_id")), "hit-ids")
    touched = docs.join(hit_ids, docs["doc_id"].eqNullSafe(hit_ids["hit_id"]), "left_semi")
    around = F.expr(f"""filter(array_distinct(flatten(transform(met, at -> sequence(greatest(at - {PLACES - 1}, 0), at)))),
        start -> start + {WINDOW} <= size(words))""")
    places = [touched.join(met, touched["doc_id"].eqNullSafe(met["doc_id"])).select(touched["doc_id"], words("text").alias("words"), "met")
              .select("doc_id", "words", F.explode(around).alias("start")).withColumn("length", F.lit(WINDOW))]
    # one search for each length of short items, at most WINDOW - 1 of them
    for (length,) in windows.where(F.col("length") < WINDOW).select("length").distinct().collect():
        places.append(worded.where(F.size("words") >= length).select(
            "doc_id", "words", F.explode(F.expr(f"sequence(0, size(words) - {length})")).alias("start")).withColumn("length", F.lit(length)))
    hits = reduce(DataFrame.union, [
        p.select("doc_id", "start", "length", F.expr("xxhash64(slice(words, start + 1, length))").alias("window")) for p in places])

    covered = F.expr("""aggregate(array_sort(transform(spans, m -> struct(m.start as start, m.start + m.length as stop))),
        struct(0 as stop, 0L as hit),
        (a, m) -> struct(greatest(a.stop, m.stop) as stop, a.hit + greatest(0, m.stop - greatest(a.stop, m.start)) as hit)).hit""")
    found = scratch.keep(
        hits.join(windows, ["length", "window"]).groupBy(F.col("doc_id").alias("hit_id"))
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("item_ids").alias("sharing"))
        .select("hit_id", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("sharing"))).alias("item_ids")), "found")
    scratch.drop("items", "marks", "windows", "met", "hit-ids")
    none = F.array().cast(found.schema["item_ids"].dataType)
    return (docs.select("doc_id", F.size(words("text")).cast("long").alias("n_words"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids")))
