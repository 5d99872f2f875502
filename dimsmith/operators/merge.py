"""Dimension merges and the fact sync, as pure ``(target, source) -> result``
functions.

Parquet tables cannot be updated in place, so each merge joins the current
target with the staged source once (a full outer join on the natural key,
or semi/anti joins for the fact) and returns the complete new table; the
caller writes it as a new version. Every merge also returns a change table
with one row per action, so the same join feeds the new table and the load
statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.timefmt import HIGHEST_DATE
from dimsmith.operators.keys import assign_surrogate_keys

INSERT, UPDATE, DELETE, KEEP = "INSERT", "UPDATE", "DELETE", "KEEP"


class MergeError(RuntimeError):
    """Raised before anything is written when staged rows break a merge rule."""


@dataclass
class MergeResult:
    """The whole new table, plus the rows each action touched.

    ``actions`` has one row per target row and per inserted row, with an
    ``action`` column (INSERT, UPDATE, DELETE or KEEP) and ``changed``: whether
    an updated row ends with any other value than before.
    """

    table: DataFrame
    actions: DataFrame
    base_high_water: int | None = None
    inserted: DataFrame | None = None

    def high_water(self) -> int | None:
        """Greatest surrogate key issued so far, to carry to the next load."""
        if self.base_high_water is None:
            return None
        return self.base_high_water + (self.inserted.count() if self.inserted is not None else 0)

    def counts(self) -> dict[str, int]:
        rows = self.actions.groupBy("action").count().collect()
        out = {INSERT: 0, UPDATE: 0, DELETE: 0, KEEP: 0}
        out.update({r["action"]: r["count"] for r in rows})
        return out


def _taken(action: str | Column, changed: Column | None = None) -> list[Column]:
    """The columns of ``MergeResult.actions``."""
    named = F.lit(action) if isinstance(action, str) else action
    return [named.alias("action"), (F.lit(False) if changed is None else changed).alias("changed")]


def _differs(new: dict[str, Column]) -> Column:
    """Whether any new value differs from the stored one (NULLs equal)."""
    out = F.lit(False)
    for name, value in new.items():
        out = out | ~value.eqNullSafe(F.col("t_" + name))
    return out


def _tagged(df: DataFrame, prefix: str, flag: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns], F.lit(True).alias(flag))


def _on(key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        c = F.col("t_" + k) == F.col("s_" + k)
        cond = c if cond is None else cond & c
    return cond


def merge_preflight(
    target: DataFrame,
    surrogate: str,
    carried: int | None,
    source: DataFrame | None = None,
    key: Sequence[str] = (),
    what: str = "merge",
) -> int:
    """The high-water mark: the target's greatest key or the ``carried`` one.

    When ``source`` is given, the same job finds out whether a natural key is
    staged twice, which is an error.
    """
    checks = target.agg(F.max(surrogate).cast("long").alias("v")).select(F.lit("high").alias("s"), "v")
    if source is not None:
        dup = source.groupBy(*key).agg(F.count(F.lit(1)).alias("c")).agg(F.max("c").cast("long").alias("v"))
        checks = checks.unionByName(dup.select(F.lit("dup").alias("s"), "v"))
    got = {r["s"]: r["v"] for r in checks.collect()}
    if (got.get("dup") or 0) > 1:
        raise MergeError(f"{what}: a staged natural key {list(key)} occurs more than once")
    return max(got.get("high") or 0, carried or 0)


def merge_insert_only(target: DataFrame, source: DataFrame, key: Sequence[str] | str) -> MergeResult:
    """Insert source rows whose key the target lacks; never update or delete.

    Repeated source rows with an unseen key are all inserted. Applying the
    same source twice adds nothing the second time.
    """
    keys = [key] if isinstance(key, str) else list(key)
    new = source.join(target.select(*keys), keys, "left_anti").select(*target.columns)
    table = target.unionByName(new)
    actions = target.select(*_taken(KEEP)).unionByName(new.select(*_taken(INSERT)))
    return MergeResult(table, actions)


def merge_junk_dimension(
    target: DataFrame,
    source: DataFrame,
    attributes: Sequence[str],
    key: str,
    high_water: int | None = None,
) -> MergeResult:
    """Insert unseen attribute combinations with fresh keys in attribute order."""
    attrs = list(attributes)
    new = source.select(*attrs).distinct().join(target.select(*attrs), attrs, "left_anti")
    h = merge_preflight(target, key, high_water)
    keyed = assign_surrogate_keys(new, attrs, h, key).select(*target.columns)
    table = target.unionByName(keyed)
    actions = target.select(*_taken(KEEP)).unionByName(keyed.select(*_taken(INSERT)))
    return MergeResult(table, actions, h, keyed)


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str] | str,
) -> DataFrame:
    """Every action a keyed merge would take, with both sides' values.

    One row per target row and per unmatched source row. Columns are the
    target's prefixed ``t_``, the source's prefixed ``s_``, and ``action``:
    INSERT (source only), UPDATE (both), DELETE (target only).
    """
    keys = [key] if isinstance(key, str) else list(key)
    joined = _tagged(target, "t_", "_in_t").join(_tagged(source, "s_", "_in_s"), _on(keys), "full_outer")
    action = (
        F.when(F.col("_in_t").isNull(), F.lit(INSERT))
        .when(F.col("_in_s").isNull(), F.lit(DELETE))
        .otherwise(F.lit(UPDATE))
    )
    return joined.withColumn("action", action).drop("_in_t", "_in_s")


def merge_scd1(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str] | str,
    update: Sequence[str],
    surrogate: str,
    high_water: int | None = None,
    delete_missing: bool = True,
    protect: Column | None = None,
    check_unique: bool = True,
) -> MergeResult:
    """Type 1 merge: matched rows take the source's ``update`` columns, new
    keys are inserted with fresh surrogate keys, and (by default) target
    rows whose key is not staged are deleted.

    ``protect`` is a condition on target columns (prefixed ``t_``) of rows that
    are neither changed nor deleted, e.g. the unknown member. ``check_unique``
    rejects a source that stages a natural key twice; turn it off only for
    sources unique by construction.
    """
    keys = [key] if isinstance(key, str) else list(key)
    changes = merge_changes(target, source, keys)
    keep = (F.col("action") == DELETE) & F.lit(not delete_missing)
    if protect is not None:
        keep = keep | ((F.col("action") != INSERT) & protect)
    changes = changes.withColumn("action", F.when(keep, F.lit(KEEP)).otherwise(F.col("action")))
    cols = target.columns
    updated = F.col("action") == UPDATE
    new = {c: F.when(updated, F.col("s_" + c)).otherwise(F.col("t_" + c)) for c in update}
    existing = changes.where(F.col("action").isin(UPDATE, KEEP)).select(*[new.get(c, F.col("t_" + c)).alias(c) for c in cols])
    inserts = changes.where(F.col("action") == INSERT).select(
        *[F.col("s_" + c).alias(c) for c in cols if c != surrogate]
    )
    h = merge_preflight(target, surrogate, high_water, source if check_unique else None, keys, "type 1 merge")
    keyed = assign_surrogate_keys(inserts, keys, h, surrogate).select(*cols)
    actions = changes.select(*_taken(F.col("action"), updated & _differs(new)))
    return MergeResult(existing.unionByName(keyed), actions, h, keyed)


def merge_scd1_soft_delete(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str] | str,
    update: Sequence[str],
    surrogate: str,
    status: str,
    active: str,
    inactive: str,
    high_water: int | None = None,
    reactivate: bool = False,
    check_unique: bool = True,
    protect: Column | None = None,
) -> MergeResult:
    """Type 1 merge that never deletes: matched rows take only the ``update``
    columns, new keys are inserted with ``status = active``, and target rows
    whose key is not staged get ``status = inactive``. A returning key keeps
    its status unless ``reactivate``. ``protect`` (on ``t_`` columns) exempts
    target rows from every change.
    """
    keys = [key] if isinstance(key, str) else list(key)
    changes = merge_changes(target, source, keys)
    if protect is not None:
        keep = (F.col("action") != INSERT) & protect
        changes = changes.withColumn("action", F.when(keep, F.lit(KEEP)).otherwise(F.col("action")))
    cols = target.columns
    is_upd, is_del = F.col("action") == UPDATE, F.col("action") == DELETE
    new = {c: F.when(is_upd, F.col("s_" + c)).otherwise(F.col("t_" + c)) for c in update}
    new_status = F.when(is_del, F.lit(inactive))
    if reactivate:
        new_status = new_status.when(is_upd, F.lit(active))
    new[status] = new_status.otherwise(F.col("t_" + status))
    existing = changes.where(F.col("action") != INSERT).select(*[new.get(c, F.col("t_" + c)).alias(c) for c in cols])
    inserts = changes.where(F.col("action") == INSERT).select(
        *[(F.lit(active) if c == status else F.col("s_" + c)).alias(c) for c in cols if c != surrogate]
    )
    h = merge_preflight(
        target, surrogate, high_water, source if check_unique else None, keys, "soft-delete merge"
    )
    keyed = assign_surrogate_keys(inserts, keys, h, surrogate).select(*cols)
    actions = changes.select(
        *_taken(F.when(is_del, F.lit(UPDATE)).otherwise(F.col("action")), (is_upd | is_del) & _differs(new)))
    return MergeResult(existing.unionByName(keyed), actions, h, keyed)


def merge_scd2(
    target: DataFrame,
    source: DataFrame,
    key: str,
    surrogate: str,
    load_date: dt.date | str,
    tracked: Sequence[str] | None = None,
    high_water: int | None = None,
    effective: str = "row_effective_date",
    expiration: str = "row_expiration_date",
    indicator: str = "current_row_indicator",
    active_col: str = "customer_active",
    current: str = "Current",
    expired: str = "Expired",
    active: str = "Active",
    inactive: str = "Inactive",
    protect: Column | None = None,
    check_unique: bool = True,
    update_in_place: bool = False,
    flag_missing: bool = True,
) -> MergeResult:
    """Type 2 merge matched on ``key`` against every version.

    * staged key, no target rows: insert a current version from the load date;
    * staged key, current target row: expire it on the load date and insert a
      successor with the source values (only when ``tracked`` columns
      changed, if ``tracked`` is given; the staged row must be active);
    * staged key, expired rows: left as they are;
    * target key not staged: every version is flagged inactive.

    Inserted rows get keys above the high-water mark in ascending key order.
    ``protect`` (on ``t_`` columns) exempts target rows from every change.
    With ``update_in_place`` a current row whose ``tracked`` columns are the
    same takes the other staged values. ``flag_missing=False`` suits a source
    that holds only part of the keys: absence from it means nothing.
    """
    d = F.lit(str(load_date)).cast("date")
    changes = merge_changes(target, source, [key])
    t_current = F.col("t_" + indicator) == current
    staged_active = F.col("s_" + active_col) == active
    if tracked:
        changed = None
        for c in tracked:
            diff = ~F.col("t_" + c).eqNullSafe(F.col("s_" + c))
            changed = diff if changed is None else changed | diff
    else:
        changed = F.lit(True)
    is_upd = F.col("action") == UPDATE
    free = F.lit(True) if protect is None else ~protect
    expire = is_upd & t_current & changed & free
    renew = is_upd & t_current & ~changed & free & F.lit(update_in_place)
    flag_inactive = (F.col("action") == DELETE) & free & F.lit(flag_missing)

    cols = target.columns
    src_cols = set(source.columns)
    fixed = {indicator: F.when(expire, F.lit(expired)), expiration: F.when(expire, d)}
    new = {}
    for c in cols:
        value = fixed.get(c, F.when(renew, F.col("s_" + c)) if c in src_cols else None)
        if c == active_col:
            value = value.when(flag_inactive, F.lit(inactive))
        if value is not None:
            new[c] = value.otherwise(F.col("t_" + c))
    existing = changes.where(F.col("action") != INSERT).select(*[new.get(c, F.col("t_" + c)).alias(c) for c in cols])

    def new_col(c: str) -> Column:
        if c == effective:
            return d.alias(c)
        if c == expiration:
            return F.lit(HIGHEST_DATE).alias(c)
        if c == indicator:
            return F.lit(current).alias(c)
        return F.col("s_" + c).alias(c) if c in src_cols else F.lit(None).alias(c)

    inserts = changes.where(
        (F.col("action") == INSERT) | (expire & staged_active)
    ).select(*[new_col(c) for c in cols if c != surrogate])
    h = merge_preflight(target, surrogate, high_water, source if check_unique else None, [key], "type 2 merge")
    keyed = assign_surrogate_keys(inserts, [key], h, surrogate).select(*cols)
    touched = expire | renew | flag_inactive
    action = F.when(F.col("action") == INSERT, F.lit(INSERT)).when(touched, F.lit(UPDATE)).otherwise(F.lit(KEEP))
    actions = changes.select(*_taken(action, touched & _differs(new))).unionByName(
        changes.where(expire & staged_active).select(*_taken(INSERT)))
    return MergeResult(existing.unionByName(keyed), actions, h, keyed)


def merge_fact_snapshot(
    target: DataFrame,
    source: DataFrame,
    match: Sequence[str],
    delete_missing: bool = True,
    required: Sequence[str] = (),
    staged: DataFrame | None = None,
) -> MergeResult:
    """Sync a fact table with a staged batch at the grain of ``match``.

    Target rows whose match key is staged stay unchanged; staged rows whose
    match key the target lacks are all inserted (repeats included); target
    rows whose key is not staged are deleted unless ``delete_missing`` is off.
    Evaluating the result fails when an inserted row has NULL in a
    ``required`` column; nothing is scanned twice for the check. ``staged``
    gives the match keys of the whole batch where ``source`` leaves out rows
    that the target has.
    """
    m = list(match)
    source_keys = (source if staged is None else staged).select(*m).distinct()
    target_keys = target.select(*m).distinct()
    kept = target.join(source_keys, m, "left_semi").select(*target.columns) if delete_missing else target
    inserted = source.join(target_keys, m, "left_anti").select(*target.columns)
    if required:
        # The error sits in the projected columns, above the anti join: a
        # filter would be pushed below it and reject rows already loaded.
        error = F.raise_error(F.concat(
            F.lit(f"fact sync: an inserted row lacks one of {list(required)}: "), F.to_json(F.struct(*m))))
        inserted = inserted.select(*[
            F.coalesce(c, error.cast(source.schema[c].dataType)).alias(c) if c in required else F.col(c)
            for c in target.columns])
    table = kept.unionByName(inserted)
    actions = kept.select(*_taken(KEEP)).unionByName(inserted.select(*_taken(INSERT)))
    if delete_missing:
        deleted = target.join(source_keys, m, "left_anti").select(*_taken(DELETE))
        actions = actions.unionByName(deleted)
    return MergeResult(table, actions)


def group_fingerprints(df: DataFrame, group: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """``group`` and ``fingerprint``: equal for groups that hold the same rows
    equally often, in any order. Each row's hashes (128 bits) are summed up, so
    a large group is combined before the shuffle."""
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in compared])
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), nulls, *compared).cast("decimal(20,0)"))
    return df.groupBy(*group).agg(F.struct(F.count(F.lit(1)), total(1), total(2)).alias("fingerprint"))


def changed_groups(target: DataFrame, source: DataFrame, group: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """The groups that both sides hold with different rows (as multisets)."""
    old = group_fingerprints(target, group, compared).withColumnRenamed("fingerprint", "old")
    new = group_fingerprints(source, group, compared).withColumnRenamed("fingerprint", "new")
    return old.join(new, list(group)).where(F.col("old") != F.col("new")).select(*group)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both hold the same rows equally often, in any order (NULLs
    equal). Each side is shuffled once."""
    counted = a.select("*", F.lit(1).alias("_more")).unionByName(b.select("*", F.lit(-1).alias("_more")))
    return counted.groupBy(*a.columns).agg(F.sum("_more").alias("_more")).where("_more <> 0").isEmpty()
