"""Change detection and upserts over plain Parquet tables.

Spark cannot ``MERGE`` into Parquet, so an upsert is composed from
DataFrames: the staged versions are folded in delivery order, joined to the
target by merge key, and the merged table is written as a new version of the
target.

Semantics of applying deliveries d1..dm (in order) to a target T, per key:

* the key's value is the version of the latest delivery holding it;
* a key counts as changed when some delivery's version differs from the one
  before it (T's row, or the previous delivery's) -- a resend of identical
  rows changes nothing, not even the audit columns;
* a changed key is stamped with the stamp of the delivery holding its last
  change; an unchanged key keeps its old stamp;
* a key already in T keeps its surrogate key; a new key gets the target
  maximum plus its rank in the order (first delivery holding it, key).

This equals applying the deliveries one at a time, but runs set-based: the
batch is folded to one row per key (only keys with several rows are shuffled for that; the window per key is bounded
by the rows that the deliveries hold of it) and joined once to the target, which tells
new keys and real changes.  Only these meet the target again when the merged table is
written, and only the new keys are sorted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize
from starmart.operators.sequence import assign_sequence
from starmart.sources.feeds import ORDER

STAMP_COLUMNS = ["t_timestamp", "t_job_id"]
#: So many keys are sent to every executor, which takes some 100 MB there.
FEW_KEYS = 3_000_000
#: Says of a version whether its key may have others in the batch; see :func:`mark_keys`.
REPEATED = "_repeated"
#: The marks of keys take 32 bits for each key, and together at most so many (32 MB).
MARK_BITS = 2**28
_BLOCK = 4096  # bits in a row of the marks


def null_safe_equal(cols_a: list[Column], cols_b: list[Column]) -> Column:
    """AND of ``a <=> b`` over column pairs."""
    out = F.lit(True)
    for a, b in zip(cols_a, cols_b):
        out = out & a.eqNullSafe(b)
    return out


def changed_rows(incoming: DataFrame, target: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct incoming rows for which no target row is equal in all ``cols``.

    NULL equals NULL and columns are compared by position; this is SQL
    ``EXCEPT`` (``subtract``), planned by Spark as a null-safe anti join.
    """
    return incoming.select(*cols).subtract(target.select(*cols))


@dataclass
class Versions:
    """One version per (delivery, key) of a staged batch and the blocked deliveries."""

    versions: DataFrame   # ORDER, keys, values, stamp columns
    conflicts: DataFrame  # ORDER, delivery_id, keys, versions, row_count


def _row_hash(values: list[str]) -> Column:
    """A 64-bit hash of a row; NULLs alone leave no trace in ``xxhash64``."""
    return F.xxhash64(*values, *[F.col(v).isNull() for v in values])


def differing_keys(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keys with two or more different rows, found by the hashes of their values.

    Most keys occur once, and grouping them before the shuffle would only fill the memory of the
    tasks.  So the rows are dealt by key first.
    """
    dealt = rows.select(*keys, _row_hash(values).alias("_hash")).repartition(*keys)
    return (dealt.groupBy(*keys).agg(F.min("_hash").alias("_low"), F.max("_hash").alias("_high"))
            .where("_low != _high").select(*keys))


def rows_with_keys(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose key is among the ``chosen`` ones; NULL is no key.  Only if these are many, the rows are shuffled."""
    chosen = materialize(chosen)
    few = chosen.count() <= FEW_KEYS
    return rows.join(F.broadcast(chosen) if few else chosen.hint("shuffle_hash"), chosen.columns, "left_semi")


def repeated_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with two or more rows; NULL is a key like any other.  As in :func:`differing_keys`, rows are dealt by key first."""
    return rows.select(*keys).repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(*keys)


def mark_keys(rows: DataFrame, chosen: DataFrame, name: str) -> DataFrame:
    """Add a boolean column that is true for every row whose key is among the ``chosen`` ones, and for few others.

    Rows of one key get one value.  The rows stay where they are: each key sets one bit, and the bits are sent
    to every executor.  The more keys there are for these bits, the more other rows are marked, too.
    """
    keys = chosen.columns
    chosen = materialize(chosen)
    number = chosen.count()
    if not number:
        return rows.withColumn(name, F.lit(False))
    bits = min(MARK_BITS, _BLOCK * (32 * number // _BLOCK + 1))
    bit = F.pmod(F.xxhash64(*keys), F.lit(bits))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(bit, F.lit(64)).cast("int"))
    block, word = F.floor(bit / _BLOCK), F.floor(F.pmod(bit, F.lit(_BLOCK)) / 64).cast("int")
    words = chosen.groupBy(block.alias("_block"), word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    marks = words.groupBy("_block").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_found")).select(
        "_block", F.transform(F.sequence(F.lit(0), F.lit(_BLOCK // 64 - 1)), lambda i: F.coalesce(F.col("_found")[i], F.lit(0))).alias("_marks"))
    return rows.join(F.broadcast(marks), block == F.col("_block"), "left").select(
        *rows.columns, F.coalesce(F.get("_marks", word).bitwiseAND(one) != 0, F.lit(False)).alias(name))


def collapse_versions(rows: DataFrame, keys: list[str], values: list[str], copies: bool = False) -> Versions:
    """Collapse identical rows per (delivery, key) and find conflicting deliveries.

    ``rows`` must carry ORDER and delivery_id.  A delivery that offers two or
    more different versions of one key (NULL equal to NULL) is blocked whole:
    none of its versions is returned.  Most keys have one row, which can neither conflict nor
    be a copy, so only the rows of other keys are compared.  With
    ``copies`` identical rows are kept, which :func:`apply_versions` takes as one, and the column ``REPEATED`` is added.
    """
    place = [ORDER, "delivery_id", *keys]
    marked = mark_keys(rows, repeated_keys(rows, keys), REPEATED)
    conflicts = materialize(marked.where(REPEATED).groupBy(*place, *values).agg(F.count(F.lit(1)).alias("_rows")).groupBy(*place).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_rows").alias("row_count")).where("versions > 1"))
    kept = marked if conflicts.isEmpty() else marked.join(conflicts.select(ORDER).distinct(), ORDER, "left_anti")
    kept = kept.select(*place, *values, REPEATED)
    if not copies:
        kept = kept.where(~F.col(REPEATED)).unionByName(kept.where(REPEATED).distinct()).drop(REPEATED)
    return Versions(kept, conflicts)


@dataclass
class Applied:
    """Result of applying staged versions to a target."""

    merged: DataFrame    # the full new target
    changes: DataFrame   # action ('insert'/'update') plus the written rows
    row_actions: DataFrame | None = None  # per staged version: delivery_id, keys, action incl. 'unchanged'
    known_from: DataFrame | None = None   # keys, _known_from: order of the delivery that inserted the key
    replaced: DataFrame | None = None     # keys and values of the updated rows before the update


def apply_versions(
    target: DataFrame,
    versions: DataFrame,
    id_col: str | None,
    keys: list[str],
    values: list[str],
    key_order: list[Column] | None = None,
    base: int | None = None,
) -> Applied:
    """Fold staged versions into ``target`` in delivery order (see module doc).

    ``target`` has id_col, keys, values and the stamp columns.  ``versions``
    has ORDER, keys, values and the stamp columns of the application that
    offers them.  ``key_order`` orders new keys after their first delivery
    (default: keys ascending, NULLs first).  With ``id_col`` None the merge
    key is the table key and no surrogate is assigned.  ``base`` is the
    largest surrogate key in use when ``target`` is only part of the table.
    """
    ids = [] if id_col is None else [id_col]
    out_cols = [*ids, *keys, *values, *STAMP_COLUMNS]
    if ids and base is None:
        base = target.select(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"]

    row, stamp = F.struct(*values), F.struct(*STAMP_COLUMNS)
    by_key = Window.partitionBy(*keys).orderBy(ORDER)
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    single = None
    if REPEATED in versions.columns:  # the only version of a key needs no folding, so it stays where it is
        single, versions = versions.where(~F.col(REPEATED)).drop(REPEATED), versions.where(REPEATED).drop(REPEATED)
    offers = versions.withColumn("_first", F.row_number().over(by_key) == 1).withColumn(
        "_differs", ~F.col("_first") & ~row.eqNullSafe(F.lag(row).over(by_key)))
    empty = target.isEmpty()
    # the last version of a key has seen all others, so no aggregation has to follow
    first = F.struct(F.col(ORDER).alias("_first_ord"), stamp.alias("_first_stamp"),
                     *([] if empty else [row.alias("_first_row")]))  # compared with the target's rows only
    batch = offers.select(
        *keys, F.first(first).over(so_far).alias("_start"), row.alias("_final"),
        F.last(F.when(F.col("_differs"), stamp), ignorenulls=True).over(so_far).alias("_later_stamp"),
        F.lead(F.lit(True)).over(by_key).isNull().alias("_last"),
    ).where("_last").select(*keys, "_start.*", "_final", "_later_stamp")
    if single is not None:
        batch = materialize(batch).unionByName(single.select(
            *keys, first.alias("_start"), row.alias("_final"), F.when(F.lit(False), stamp).alias("_later_stamp"),
        ).select(*keys, "_start.*", "_final", "_later_stamp"))
    if single is None or not empty:
        batch = materialize(batch)  # read more than once, also for the bounds of the sort that numbers new keys
    new = batch
    if not empty:
        old = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys], *[F.col(c).cast("bigint").alias(c) for c in ids], row.alias("_old"))
        met = old.join(batch, [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]).withColumn(
            "_stamp", F.coalesce("_later_stamp", F.when(~F.col("_first_row").eqNullSafe(F.col("_old")), F.col("_first_stamp"))))
        # of keys that the batch leaves unchanged, nothing else is kept
        met = materialize(met.select(*keys, *ids, "_stamp", *[
            F.when(F.col("_stamp").isNotNull(), F.col(c)).alias(c) for c in ("_old", "_final")]))
        updates = met.where("_stamp IS NOT NULL")
        known = met.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
        new = batch.join(known, [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys], "left_anti")
    new = new.select(
        "_first_ord", *keys, *[F.col("_final")[c].alias(c) for c in values],
        *[F.coalesce("_later_stamp", "_first_stamp")[c].alias(c) for c in STAMP_COLUMNS],
    )
    if ids:
        order = key_order or [F.col(k).asc_nulls_first() for k in keys]
        # single columns sort faster than the struct; all deliveries are of one phase
        first_ord = [F.col("_first_ord")[c] for c in ("received_at", "delivery_id", "rep")]
        new = assign_sequence(new, [*first_ord, *order], id_col, base)
    else:
        new = materialize(new)

    inserts = new.select(F.lit("insert").alias("action"), *out_cols)
    replaced = None
    if empty:
        merged, changes = new.select(*out_cols), inserts
    else:
        renamed = updates.select(*[F.col(c).alias(f"_b_{c}") for c in [*ids, *keys]], "_final", "_stamp")
        joined = target.join(renamed, [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in [*ids, *keys]], "left")
        touched = F.col("_stamp").isNotNull()
        carried = joined.select(
            *[F.col(c).cast("bigint").alias(c) for c in ids], *keys,
            *[F.when(touched, F.col("_final")[c]).otherwise(F.col(c)).alias(c) for c in values],
            *[F.when(touched, F.col("_stamp")[c]).otherwise(F.col(c)).alias(c) for c in STAMP_COLUMNS],
        )
        replaced = updates.select(*keys, "_old.*")
        merged = carried.unionByName(new.select(*out_cols))
        changes = updates.select(F.lit("update").alias("action"), *ids, *keys, "_final.*", "_stamp.*").unionByName(inserts)
    known_from = new.select(*keys, F.col("_first_ord").alias("_known_from"))
    once = offers.withColumn("_copy", F.col(ORDER).eqNullSafe(F.lag(ORDER).over(by_key))).where("NOT _copy").drop("_copy")
    if single is not None:
        once = once.unionByName(single.withColumns({"_first": F.lit(True), "_differs": F.lit(False)}))
    row_actions = _actions(once, target, keys, row) if "delivery_id" in versions.columns else None
    return Applied(merged, changes, row_actions, known_from, replaced)


def _actions(offers: DataFrame, target: DataFrame, keys: list[str], row: Column) -> DataFrame:
    """What each offered version does: 'insert', 'update' or 'unchanged'."""
    old = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys], row.alias("_old"))
    seen = offers.withColumn("_row", row).join(
        old, [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys], "left")
    action = (F.when(F.col("_first") & F.col("_old").isNull(), "insert")
              .when(F.col("_differs") | (F.col("_first") & ~F.col("_row").eqNullSafe(F.col("_old"))), "update")
              .otherwise("unchanged"))
    return seen.select("delivery_id", *keys, action.alias("action"))
