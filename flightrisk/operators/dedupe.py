"""One whole row per normalised key, and the rows that lose that choice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.functions.cleaning import code, fold_key, is_blank, record_time

KEY = "_key"


def _choice_terms(columns: list[str], key_col: str, created_col: str,
                  created_formats: list[str], row: str = "") -> list[tuple[Column, bool]]:
    """What the choice among repeated rows compares, in turn, and whether the larger value wins.

    ``row`` is the prefix of the columns if they are fields of a struct.
    """
    others = [c for c in columns if c not in (key_col, created_col, KEY)]
    return ([(fold_key(row + key_col), True), (record_time(row + created_col, created_formats), True)]
            + [(F.col(row + c), False) for c in [*others, key_col, created_col]])


def choice_order(df: DataFrame, key_col: str, created_col: str,
                 created_formats: list[str]) -> list:
    """Preference among rows sharing a key, best first.

    Larger upper(rtrim(raw key)) first (so a leading space loses), then the later
    parsed record time (unreadable or NULL last), then the other raw columns
    ascending with NULLs last; the raw key and record text close the order so
    the choice is total and repeatable.
    """
    return [value.desc_nulls_last() if larger else value.asc_nulls_last()
            for value, larger in _choice_terms(df.columns, key_col, created_col, created_formats)]


def is_preferred(row: str, other: str, columns: list[str], key_col: str, created_col: str,
                 created_formats: list[str]) -> Column:
    """True if the struct column ``row`` comes before ``other`` in ``choice_order``; False for equal rows."""
    def wins(a: Column, b: Column, larger: bool) -> Column:
        return F.when(~a.eqNullSafe(b), F.coalesce(a > b if larger else a < b, b.isNull()))

    pairs = zip(*(_choice_terms(columns, key_col, created_col, created_formats, f"{r}.") for r in (row, other)))
    return F.coalesce(*[wins(a, b, larger) for (a, larger), (b, _) in pairs], F.lit(False))


def drop_blank_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Rows whose key is not NULL, empty or only spaces."""
    return df.where(~is_blank(key_col))


def keep_one_per_key(raw: DataFrame, key_col: str, created_col: str,
                     created_formats: list[str]) -> DataFrame:
    """Drop blank keys, then keep the preferred whole row per upper(trim(key)).

    The blank-key filter runs before the window, and the ``row_number() = 1``
    filter lets Spark keep only the best row per key on the map side before the
    shuffle, so a key repeated on many rows never reaches one task whole.
    Output: the raw columns plus ``_key``.
    """
    keyed = drop_blank_keys(raw, key_col).withColumn(KEY, code(key_col))
    w = Window.partitionBy(KEY).orderBy(*choice_order(raw, key_col, created_col, created_formats))
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rejected_rows(raw: DataFrame, key_col: str, created_col: str,
                  created_formats: list[str]) -> DataFrame:
    """Raw rows that ``keep_one_per_key`` does not keep, with the reason.

    Adds ``RejectReason`` ('blank_key' or 'duplicate_key') and ``_key`` (the kept
    key, NULL for blank keys).  Exact repeats are first collapsed into one row
    with a multiplicity (a partial aggregate, safe for hot keys); the kept row
    gives up one copy and the remaining copies are restored by ``explode``.

    Only rows whose key repeats can lose, so the others leave before any whole row is
    sorted or compared.
    """
    cols = raw.columns
    keyed = drop_blank_keys(raw, key_col).withColumn(KEY, code(key_col))
    repeated = keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(KEY)
    rivals = keyed.join(repeated.hint("shuffle_hash"), KEY, "left_semi").select(*cols)
    blank = (raw.where(is_blank(key_col))
             .withColumn("RejectReason", F.lit("blank_key"))
             .withColumn(KEY, F.lit(None).cast("string")))
    winners = (keep_one_per_key(rivals, key_col, created_col, created_formats)
               .select(*[F.col(c).alias(f"_w_{c}") for c in cols]).withColumn("_won", F.lit(1)))
    grouped = rivals.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    cond = [grouped[c].eqNullSafe(winners[f"_w_{c}"]) for c in cols]
    joined = grouped.join(winners, on=cond, how="left")
    lost = joined.select(*cols, (F.col("_n") - F.coalesce(F.col("_won"), F.lit(0))).alias("_lost"))
    dups = (lost.where(F.col("_lost") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_lost").cast("int"))))
            .select(*cols)
            .withColumn("RejectReason", F.lit("duplicate_key"))
            .withColumn(KEY, code(key_col)))
    return blank.unionByName(dups)
