"""Cleaning the five raw feeds into typed rows and rejects.

Each ``clean_*`` function takes a raw feed DataFrame and returns a
:class:`Cleaned` pair: the typed rows that may be staged, and one reject row
per failed check.  Every check is a column expression, so cleaning is a
single narrow pass over the feed (the holiday pick adds one window).

Reject rows share one schema: ``feed`` (the landing file name),
``delivery_id``, ``row_no`` (line or element number where the feed has one),
``column_name``, ``value`` (the raw text) and ``reason``, one of
``malformed``, ``null_key``, ``not_a_number``, ``out_of_range`` and
``too_long``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.csvline import csv_fields
from starmart.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT
from starmart.functions.text import digits, title_case

# Longest text the mart accepts per column.
ITEM_LIMITS = {"family": 200, "class": 100, "perishable": 20}
STORE_LIMITS = {"city": 200, "state": 200, "type": 10}
HOLIDAY_LIMITS = {"type": 50, "locale": 50, "locale_name": 50, "description": 200, "transferred": 20}
SALE_LIMITS = {"onpromotion": 10}
# Digits that fit before the decimal point of the mart's numeric columns.
CLUSTER_DIGITS = 9          # decimal(10,1)
TRANSACTION_DIGITS = 13     # decimal(15,2)

# Locale priority of the holiday pick; any other locale ranks 4.
LOCALE_PRIORITY = {"National": 1, "Regional": 2, "Local": 3}
WORK_DAY = "Work Day"

REJECT_COLUMNS = ["feed", "delivery_id", "row_no", "column_name", "value", "reason"]


@dataclass
class Cleaned:
    """Typed rows and reject rows of one feed."""

    rows: DataFrame
    rejects: DataFrame


def _check(cond: Column, feed: Column | str, row_no, column: str | None, value, reason: str) -> tuple:
    """A check: the condition under which it fails and the reject row it then gives."""
    return cond, F.struct(
        (feed if isinstance(feed, Column) else F.lit(feed)).alias("feed"),
        F.col("delivery_id").alias("delivery_id"),
        (row_no if row_no is not None else F.lit(None)).cast("int").alias("row_no"),
        F.lit(column).cast("string").alias("column_name"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
        F.lit(reason).alias("reason"),
    )


def _with_checks(df: DataFrame, checks: list[tuple]) -> DataFrame:
    """Flag rows failing any check (``_bad``) and keep the checks for the reject output.

    The flag is one boolean expression, so the row path stays inside
    whole-stage code generation; reject rows are built only for bad rows.
    """
    bad = F.lit(False)
    for cond, _ in checks:
        bad = bad | F.coalesce(cond, F.lit(False))
    out = df.withColumn("_bad", bad)
    out._checks = checks
    return out


def _rejects_of(df: DataFrame, checks: list[tuple]) -> DataFrame:
    rows = F.array(*[F.when(F.coalesce(c, F.lit(False)), r) for c, r in checks])
    return (df.where(F.col("_bad")).select(F.explode(rows).alias("r"))
            .where(F.col("r").isNotNull()).select("r.*"))


def _split(df: DataFrame, row_cols: list) -> Cleaned:
    rows = df.where(~F.col("_bad")).select(*row_cols)
    return Cleaned(rows, _rejects_of(df, df._checks))


def _too_long(feed: Column | str, row_no, limits: dict, cleaned: dict, raw: dict) -> list[tuple]:
    return [
        _check(F.length(cleaned[c]) > n, feed, row_no, c, raw[c], "too_long")
        for c, n in limits.items()
    ]


# ---------------------------------------------------------------- items.csv
def clean_items(item_feed: DataFrame) -> Cleaned:
    """Parse items.csv lines.

    Line 1 of each delivery is the header; a NULL line number stands for any other line.  A line must split into exactly
    four RFC 4180 fields and its trimmed item number must be a positive
    integer, or the line is rejected as ``malformed``.  Class and perishable
    keep only their digits; family is untouched.  Over-long text is rejected.
    Rows: delivery_id, line_no, item_nbr, family, class, perishable,
    received_at.
    """
    feed = "items.csv"
    f = csv_fields("line")
    df = item_feed.where(~F.col("line_no").eqNullSafe(1)).select(
        "delivery_id", "line_no", "line", "received_at", f.alias("_f")
    )
    key_text = F.trim(F.col("_f")[0])
    key = F.when(key_text.rlike(INTEGER_TEXT), key_text.try_cast("bigint"))
    well_formed = (F.size("_f") == 4) & F.coalesce(key > 0, F.lit(False))
    df = df.select(
        "delivery_id", "line_no", "line", "received_at",
        well_formed.alias("_ok"),
        F.when(well_formed, key).alias("item_nbr"),
        F.when(well_formed, F.col("_f")[1]).alias("family"),
        F.when(well_formed, digits(F.col("_f")[2])).alias("class"),
        F.when(well_formed, digits(F.col("_f")[3])).alias("perishable"),
        F.when(well_formed, F.col("_f")[2]).alias("_raw_class"),
        F.when(well_formed, F.col("_f")[3]).alias("_raw_perishable"),
    )
    row_no = F.col("line_no")
    checks = [_check(~F.col("_ok"), feed, row_no, None, F.col("line"), "malformed")]
    checks += _too_long(
        feed, row_no, ITEM_LIMITS,
        {"family": F.col("family"), "class": F.col("class"), "perishable": F.col("perishable")},
        {"family": F.col("family"), "class": F.col("_raw_class"), "perishable": F.col("_raw_perishable")},
    )
    return _split(
        _with_checks(df, checks),
        ["delivery_id", "line_no", "item_nbr", "family", "class", "perishable", "received_at"],
    )


# -------------------------------------------------------------- stores.json
STORE_DOC_SCHEMA = "store_nbr string, city string, state string, type string, cluster string"


def typed_stores(docs: DataFrame, feed: Column | str, row_no: Column | None) -> Cleaned:
    """Type store records that have the five text fields store_nbr..cluster.

    Shared by the JSON and CSV store feeds.  The store number keeps its
    digits; city, state and type are title-cased; the cluster keeps its
    digits as decimal(10,1).
    """
    nbr_digits = digits("store_nbr")
    cl_digits = digits("cluster")
    df = docs.select(
        "*",
        F.when(nbr_digits != "", nbr_digits.try_cast("bigint")).alias("_nbr"),
        title_case("city").alias("_city"),
        title_case("state").alias("_state"),
        title_case("type").alias("_type"),
        F.when((cl_digits != "") & (F.length(cl_digits) <= CLUSTER_DIGITS), cl_digits.cast("decimal(10,1)")).alias("_cluster"),
    )
    checks = [
        _check(F.col("_nbr").isNull(), feed, row_no, "store_nbr", None, "null_key"),
        _check(F.length(cl_digits) > CLUSTER_DIGITS, feed, row_no, "cluster", F.col("cluster"), "out_of_range"),
    ]
    checks += _too_long(
        feed, row_no, STORE_LIMITS,
        {"city": F.col("_city"), "state": F.col("_state"), "type": F.col("_type")},
        {"city": F.col("city"), "state": F.col("state"), "type": F.col("type")},
    )
    df = _with_checks(df, checks)
    return Cleaned(
        df.where(~F.col("_bad")).select(
            "delivery_id", *(["element_no"] if "element_no" in docs.columns else []),
            F.col("_nbr").alias("store_nbr"), F.col("_city").alias("city"),
            F.col("_state").alias("state"), F.col("_type").alias("type"),
            F.col("_cluster").alias("cluster"), "received_at",
        ),
        _rejects_of(df, checks),
    )


def clean_stores(store_feed: DataFrame) -> Cleaned:
    """Parse stores.json elements (one JSON object per row) into typed stores.

    Keys bind by exact name; a number is taken as its JSON text; a doc that is
    not an object gives all NULLs.  Rows: delivery_id, element_no, store_nbr,
    city, state, type, cluster, received_at.  Rejects: NULL store number,
    cluster with too many digits, over-long text.
    """
    return typed_stores(store_docs(store_feed), "stores.json", F.col("element_no"))


STORE_TEXT = ["store_nbr", "city", "state", "type", "cluster"]


def store_docs(store_feed: DataFrame) -> DataFrame:
    """The five text fields of every stores.json element."""
    return store_feed.select(
        "delivery_id", "element_no", "received_at", F.from_json("doc", STORE_DOC_SCHEMA).alias("_j"),
    ).select("delivery_id", "element_no", "received_at", "_j.*")


def store_lines(store_csv_feed: DataFrame) -> DataFrame:
    """The five text fields of every stores.csv line, bound by position.

    Line 1 is the header.  Missing fields are NULL and extra ones are
    ignored; a line with unbalanced quotes has only NULLs.
    """
    lines = store_csv_feed.where(~F.col("line_no").eqNullSafe(1)).withColumn("_f", csv_fields("line"))
    return lines.select("delivery_id", F.col("line_no").alias("element_no"), "received_at",
                        *[F.get("_f", F.lit(i)).alias(c) for i, c in enumerate(STORE_TEXT)])


def clean_store_lines(store_csv_feed: DataFrame) -> Cleaned:
    """Parse stores.csv lines into typed stores, by the rules of :func:`clean_stores`."""
    return typed_stores(store_lines(store_csv_feed), "stores.csv", F.col("element_no"))


def store_files(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The text fields of both kinds of store file, as one feed.

    Files of the two kinds may share a delivery id, so each file gets a
    number of its own as ``delivery_id``: twice the id, plus 1 for stores.csv.
    That keeps the order of deliveries and puts stores.json first on a tie.
    """
    cols = ["element_no", "received_at", *STORE_TEXT]
    return docs.select((F.col("delivery_id") * 2).alias("delivery_id"), F.lit("stores.json").alias("file"), *cols).union(
        lines.select((F.col("delivery_id") * 2 + 1).alias("delivery_id"), F.lit("stores.csv").alias("file"), *cols))


def clean_store_files(files: DataFrame) -> Cleaned:
    """Type the rows of :func:`store_files`."""
    return typed_stores(files, F.col("file"), F.col("element_no"))


# ------------------------------------------------------ holidays_events.csv
def locale_priority(c: str = "locale") -> Column:
    """Exact, case-sensitive priority of a holiday locale: 1, 2, 3, else 4."""
    expr = F.lit(4)
    for name, rank in sorted(LOCALE_PRIORITY.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col(c) == name, rank).otherwise(expr)
    return expr


HOLIDAY_TEXT = ["type", "locale", "locale_name", "description", "transferred"]


def pick_holidays(holiday_feed: DataFrame) -> DataFrame:
    """One holiday per (delivery, date), by locale priority, then drop work days.

    Ties break on the five text columns, ascending with NULLs last.  A picked
    row whose type is 'Work Day' or NULL is dropped and nothing replaces it.
    A NULL date is a group of its own.  Keeps received_at.
    """
    w = Window.partitionBy("delivery_id", "date").orderBy(
        locale_priority().asc(), *[F.col(c).asc_nulls_last() for c in HOLIDAY_TEXT]
    )
    picked = holiday_feed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return picked.where(F.col("type").isNotNull() & (F.col("type") != WORK_DAY)).select(
        "delivery_id", "date", *HOLIDAY_TEXT, "received_at"
    )


def clean_holidays(holiday_feed: DataFrame) -> Cleaned:
    """Holiday picks; picks with over-long text are rejects."""
    feed = "holidays_events.csv"
    picked = pick_holidays(holiday_feed)
    checks = [
        _check(F.length(F.col(c)) > n, feed, None, c, F.col(c), "too_long")
        for c, n in HOLIDAY_LIMITS.items()
    ]
    return _split(_with_checks(picked, checks), ["delivery_id", "date", *HOLIDAY_TEXT, "received_at"])


# ---------------------------------------------------------- transactions.csv
def clean_transactions(transaction_feed: DataFrame) -> Cleaned:
    """Keep the digits of the ticket count as decimal(15,2); every row is kept.

    '1,532' -> 1532.00, '-5' -> 5.00, '30 tx' -> 30.00, '' -> NULL.  More
    than 13 digits is rejected as out of range.
    """
    feed = "transactions.csv"
    d = digits("transactions")
    df = transaction_feed.select(
        "*", F.when((d != "") & (F.length(d) <= TRANSACTION_DIGITS), d.cast("decimal(15,2)")).alias("_tx")
    )
    checks = [_check(F.length(d) > TRANSACTION_DIGITS, feed, None, "transactions", F.col("transactions"), "out_of_range")]
    df = _with_checks(df, checks)
    return Cleaned(
        df.where(~F.col("_bad")).select(
            "delivery_id", "date", "store_nbr", F.col("_tx").alias("transactions"), "received_at"
        ),
        _rejects_of(df, checks),
    )


# ---------------------------------------------------------------- events.csv
def clean_unit_sales(unit_sale_feed: DataFrame) -> Cleaned:
    """Type item sales: integer item number, unit sales rounded half up to 5 decimals.

    Signs survive.  Rejects: NULL id, unreadable item number or unit sales,
    unit sales of 10^10 or more in size, onpromotion over 10 characters.
    """
    feed = "events.csv"
    item_t = F.trim(F.col("item_nbr"))
    sales_t = F.trim(F.col("unit_sales"))
    item, sales = item_t.try_cast("bigint"), sales_t.try_cast("decimal(15,5)")
    sales_ok = sales_t.rlike(DECIMAL_TEXT)
    # a short number always fits its type, so only long ones are converted to check that
    item_too_large, sales_too_large = (F.length(item_t) > 18) & item.isNull(), (F.length(sales_t) > 10) & sales.isNull()
    checks = [
        _check(F.col("id").isNull(), feed, None, "id", None, "null_key"),
        _check(F.col("item_nbr").isNotNull() & (~item_t.rlike(INTEGER_TEXT) | item_too_large), feed, None, "item_nbr", F.col("item_nbr"),
               "not_a_number"),
        _check(F.col("unit_sales").isNotNull() & ~sales_ok, feed, None, "unit_sales", F.col("unit_sales"), "not_a_number"),
        _check(sales_too_large & sales_ok, feed, None, "unit_sales", F.col("unit_sales"), "out_of_range"),
        _check(F.length("onpromotion") > SALE_LIMITS["onpromotion"], feed, None, "onpromotion", F.col("onpromotion"), "too_long"),
    ]
    df = _with_checks(unit_sale_feed, checks)
    return Cleaned(
        df.where(~F.col("_bad")).select(  # these texts have passed the checks, which cost more than converting them again
            "delivery_id", "id", "date", "store_nbr", item.alias("item_nbr"), sales.alias("unit_sales"), "onpromotion", "received_at",
        ),
        _rejects_of(df, checks),
    )


def all_rejects(parts: list[DataFrame]) -> DataFrame:
    """Union of reject outputs in the common reject schema."""
    return reduce(lambda a, b: a.unionByName(b), [p.select(*REJECT_COLUMNS) for p in parts])
