"""Whole warehouse loads over a ``TableStore``.

Stages of the nightly load, in order:

1. ``extract``     full CSV snapshots of the four operational tables;
2. ``land``        the snapshots parsed with declared schemas into Parquet,
                   unparseable rows quarantined;
3. ``dimensions``  five staging tables built, five merges applied, and the
                   five dimensions published in one commit;
4. ``sales``       sales staging appended, validated, resolved against the
                   dimensions of this run, and the fact synced.

Every stage ends with a commit that names the stage and the run, so a
restarted run skips finished stages and never applies a merge twice. A load
whose sales are rejected puts the dimensions back, keeps the staged rows for
inspection and can be run again for the same date.

The sales fact is kept in parts, one for each month, and a load rewrites only
the months whose rows it changes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith import schemas
from dimsmith.functions import composite_id, date_key, epoch_seconds, epoch_to_local, lower_email, time_of_day
from dimsmith.operators.joins import lookup_smallest_key
from dimsmith.operators.merge import DELETE, INSERT, KEEP, UPDATE, MergeError, MergeResult, changed_groups, same_rows
from dimsmith.plans import dimensions as dims
from dimsmith.plans import facts
from dimsmith.plans import staging as stg
from dimsmith.session import materialize, run_concurrently, work_folder
from dimsmith.sources import files
from dimsmith.sources.store import TableStore, row_count
from dimsmith.sources.tables import SourceTables

RAW = ("shop_orders", "order_items", "stores", "payments")
DIMENSIONS = ("product", "customer", "date", "store", "voucher")
#: When the stored warehouse state of the packaged jobs was loaded.
PREVIOUS_LOAD = "2024-07-01"
STAGES = ("extract", "land", "dimensions", "sales")
SURROGATES = {"product": "product_key", "customer": "customer_key", "store": "store_key", "voucher": "voucher_key"}
STAGING_SCHEMAS = {
    "staging_product": T.StructType([T.StructField("sku", T.StringType()), T.StructField("product_name", T.StringType())]),
    "staging_customer": schemas.CUSTOMER_STAGING,
    "staging_store": schemas.STORE_STAGING,
    "staging_voucher": T.StructType([T.StructField(a, T.StringType()) for a in schemas.VOUCHER_ATTRIBUTES]),
    "staging_sales": schemas.SALES_STAGING,
}
REPORT_SCHEMA = "stage string, status string, rows_out bigint"
DIMENSION_REPORT_SCHEMA = "dimension string, row_count bigint, inserted bigint, updated bigint, deleted bigint"


@dataclass
class LoadSettings:
    """Parameters of one load. The defaults reproduce the published load;
    ``repeated_full_loads`` suits reloading full snapshots every night and
    ``only_new_orders`` loading what came since the last load."""

    load_date: str = dims.DEFAULT_LOAD_DATE
    tz: str = "UTC"
    provider: str = stg.DEFAULT_PROVIDER
    #: Add the stored order counts to the staged ones.
    accumulate: bool = True
    #: Customer columns whose change makes a new version (None: every load does).
    tracked: tuple[str, ...] | None = None
    #: Take other customer values over without a new version.
    update_in_place: bool = False
    #: Leave the members with key 0 as they are.
    protect_unknown: bool = False
    #: Open stores again that are back in the source.
    reactivate: bool = False
    #: Products, orders and customers missing from the source are gone.
    delete_missing: bool = True
    #: Report only rows that end with another value as updated.
    count_changes: bool = False
    #: Weight net prices by quantity; leave no gaps between discount bands.
    weighted_net_price: bool = False
    contiguous_bands: bool = False

    @classmethod
    def repeated_full_loads(cls, load_date: str = dims.DEFAULT_LOAD_DATE, **kw) -> "LoadSettings":
        """A second load of the same extracts changes nothing."""
        return cls(load_date=load_date, accumulate=False, tracked=("customer_recurring",), update_in_place=True,
                   protect_unknown=True, reactivate=True, count_changes=True, **kw)

    @classmethod
    def only_new_orders(cls, load_date: str = dims.DEFAULT_LOAD_DATE, **kw) -> "LoadSettings":
        """Order counts add up, and what the batch lacks is kept."""
        return cls(load_date=load_date, delete_missing=False, **kw)

    @property
    def run_id(self) -> str:
        return f"load-{self.load_date}-{self.tz}-{self.provider}"


# ------------------------------------------------------------ set-up

def init_warehouse(store: TableStore, previous: SourceTables | None = None) -> None:
    """Create every table of the warehouse in one commit.

    With ``previous`` the product, customer and store dimensions and the
    sales fact start from a stored earlier load; otherwise they start empty
    with their unknown members. The date dimension starts empty and the
    voucher dimension holds only its unknown member.
    """
    spark = store.spark
    if previous is not None:
        product = previous.wh_product.select(*schemas.PRODUCT_DIM.fieldNames())
        customer = previous.wh_customer.select(*schemas.CUSTOMER_DIM.fieldNames())
        store_dim = previous.wh_store.select(*schemas.STORE_DIM.fieldNames())
        fact = previous.wh_sales_fact.select(*schemas.SALES_FACT.fieldNames())
    else:
        product = spark.createDataFrame([schemas.UNKNOWN_PRODUCT], schemas.PRODUCT_DIM)
        customer = dims.seeded_customer_dimension(spark)
        store_dim = spark.createDataFrame([], schemas.STORE_DIM)
        fact = spark.createDataFrame([], schemas.SALES_FACT)
    tables = {
        "product": product,
        "customer": customer,
        "store": store_dim,
        "date": dims.empty_date_dimension(spark),
        "voucher": dims.seeded_voucher_dimension(spark),
    }
    versions = {n: store.write(n, df) for n, df in tables.items()}
    high_water = _greatest_keys(spark, versions)
    # An empty table stands for the fact; its rows lie in the parts.
    versions["sales_fact"] = store.write("sales_fact", spark.createDataFrame([], schemas.SALES_FACT))
    months = [r[0] for r in fact.select(_month()).distinct().collect()]
    versions |= store.write_parts("sales_fact", fact, _month(), months)
    store.commit(versions, stage="init", high_water=high_water)


def _greatest_keys(spark: SparkSession, versions: dict[str, str]) -> dict[str, int]:
    """Greatest surrogate key of each dimension version, in one job."""
    parts = [
        spark.read.parquet(versions[name]).agg(F.max(key).cast("long").alias("k")).select(F.lit(name).alias("d"), "k")
        for name, key in SURROGATES.items()
    ]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return {r["d"]: r["k"] or 0 for r in df.collect()}


def _month() -> Column:
    """The part of the fact that a row belongs to (yyyyMM)."""
    return F.expr("date_key div 100").cast("int").alias("month")


def read_fact(store: TableStore, months: list[int] | None = None) -> DataFrame:
    """The sales fact, or the given months (yyyyMM) of it."""
    return store.read("sales_fact", months).select(*schemas.SALES_FACT.fieldNames())


def change_fact(
    store: TableStore, added: DataFrame, removed: DataFrame | None = None, on: tuple[str, ...] = facts.FACT_MATCH,
) -> dict[str, str | None]:
    """Write the months of the fact that lose or gain rows; returns what to commit.

    Stored rows whose ``on`` columns occur in ``removed`` go, then all ``added``
    rows come in. Both are read several times and should be stored. An added
    row without a store or voucher key fails the load before anything is written.
    """
    lacking = F.lit(False)
    for c in facts.REQUIRED_FACT_KEYS:
        lacking = lacking | F.col(c).isNull()
    touched = added.groupBy(_month()).agg(F.count_if(lacking).alias("lacking"))
    if removed is not None:
        gone = read_fact(store).join(removed, list(on), "left_semi").groupBy(_month()).agg(F.lit(0).cast("long").alias("lacking"))
        touched = touched.unionByName(gone)
    rows = touched.collect()  # at most two for each month
    bad = sum(r["lacking"] for r in rows)
    if bad:
        raise MergeError(f"{bad} sales rows lack one of {list(facts.REQUIRED_FACT_KEYS)}")
    months = sorted({r["month"] for r in rows})
    if not months:
        return {}
    kept = read_fact(store, months)
    if removed is not None:
        kept = kept.join(removed, list(on), "left_anti")
    rows = added.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SALES_FACT.fields])
    return store.write_parts("sales_fact", kept.unionByName(rows), _month(), months)


# ------------------------------------------------------- dimension load

def load_dimensions(
    store: TableStore, raw: dict[str, DataFrame], calendar: DataFrame, settings: LoadSettings,
) -> list[tuple]:
    """Build the five staging tables, merge them and publish the five new
    dimensions in one commit; staging is cleared except for dates.

    Returns one (dimension, row_count, inserted, updated, deleted) per
    dimension.
    """
    spark = store.spark
    head = store.head()
    orders, items = raw["shop_orders"], raw["order_items"]
    current = {d: store.read(d) for d in DIMENSIONS}
    staged = {
        "staging_customer": stg.customer_staging(orders, current["customer"], accumulate=settings.accumulate),
        "staging_product": stg.product_staging(items, orders),
        "staging_store": stg.store_staging(raw["stores"]),
        "staging_voucher": stg.voucher_staging(spark, settings.provider),
    }
    new_dates = stg.date_staging(calendar)
    old_dates = store.read_or_empty("staging_date", schemas.DATE_DIM)
    writes = {n: (lambda n=n, df=df: store.write(n, df)) for n, df in staged.items()}
    writes["staging_date"] = lambda: store.write("staging_date", old_dates.unionByName(new_dates))
    staged_paths = run_concurrently(writes)
    date_staging_path = staged_paths.pop("staging_date")
    s = {n: spark.read.parquet(p) for n, p in staged_paths.items()}
    hw = head.high_water
    results = run_concurrently({
        "product": lambda: dims.merge_products(
            current["product"], s["staging_product"], hw.get("product"), settings.protect_unknown, check_unique=False,
            delete_missing=settings.delete_missing,
        ),
        "customer": lambda: dims.merge_customers(
            current["customer"], s["staging_customer"], settings.load_date, hw.get("customer"),
            settings.protect_unknown, settings.tracked, update_in_place=settings.update_in_place,
            flag_missing=settings.delete_missing,
        ),
        "date": lambda: dims.merge_dates(current["date"], new_dates),
        "store": lambda: dims.merge_stores(
            current["store"], s["staging_store"], hw.get("store"), settings.reactivate, check_unique=False,
            protect_unknown=settings.protect_unknown,
        ),
        "voucher": lambda: dims.merge_vouchers(current["voucher"], s["staging_voucher"], hw.get("voucher")),
    })
    versions: dict[str, str | None] = run_concurrently(
        {d: (lambda d=d, r=r: store.write(d, r.table)) for d, r in results.items()}
    )
    counts = _action_counts(results, settings.count_changes)
    report, new_hw = [], {}
    for d in DIMENSIONS:
        c = counts[d]
        report.append((d, sum(c.values()) - c[DELETE], c[INSERT], c[UPDATE], c[DELETE]))
        if d in SURROGATES:
            new_hw[d] = results[d].base_high_water + c[INSERT]
    for name in staged:
        versions[name] = None
    versions["staging_date"] = date_staging_path
    store.commit(
        versions, run_id=settings.run_id, stage="dimensions",
        rows_out=sum(r[1] for r in report), high_water=new_hw,
    )
    return report


def drop_dimensions(store: TableStore) -> None:
    """Remove the five dimensions from the published warehouse in one
    commit; the fact and the staging tables stay."""
    store.commit({d: None for d in DIMENSIONS}, stage="drop_dimensions")


def clear_staging(store: TableStore, name: str) -> None:
    """Empty one staging table (it is unpublished; readers get no rows)."""
    store.commit({name: None}, stage=f"clear_{name}")


def read_staging(store: TableStore, name: str) -> DataFrame:
    """A staging table's rows; empty once cleared."""
    schema = schemas.DATE_DIM if name == "staging_date" else STAGING_SCHEMAS[name]
    return store.read_or_empty(name, schema)


def _action_counts(results: dict, count_changes: bool) -> dict[str, dict[str, int]]:
    """Rows per merge action of every dimension, from one aggregate. With
    ``count_changes`` an updated row that stays the same counts as kept."""
    same = (F.col("action") == UPDATE) & ~F.col("changed") & F.lit(count_changes)
    union = None
    for d, r in results.items():
        a = r.actions.select(F.lit(d).alias("dimension"), F.when(same, KEEP).otherwise(F.col("action")).alias("action"))
        union = a if union is None else union.unionByName(a)
    out = {d: {INSERT: 0, UPDATE: 0, DELETE: 0, KEEP: 0} for d in results}
    for row in union.groupBy("dimension", "action").count().collect():
        out[row["dimension"]][row["action"]] = row["count"]
    return out


# ------------------------------------------------------------ fact load

def _staged_sales(store: TableStore, raw: dict[str, DataFrame], settings: LoadSettings) -> DataFrame:
    """This run's sales staging: the one that an interrupted attempt committed,
    or a new one behind what other loads left there."""
    steps = [s for s in store.finished(settings.run_id) if s.startswith("sales")]
    if not steps or steps[-1] != "sales_staged":
        batch = stg.sales_staging(
            raw["order_items"], raw["shop_orders"], provider=settings.provider, tz=settings.tz,
            weighted_net_price=settings.weighted_net_price, contiguous_bands=settings.contiguous_bands)
        waiting = store.read_or_empty("staging_sales", schemas.SALES_STAGING)
        store.commit({"staging_sales": store.write("staging_sales", waiting.unionByName(batch))},
                     run_id=settings.run_id, stage="sales_staged")
    return store.read("staging_sales")


def load_sales_fact(store: TableStore, raw: dict[str, DataFrame], settings: LoadSettings) -> int:
    """Stage, validate, resolve and sync the sales fact; returns its rows.

    A batch that breaks the declared types or lacks required keys is rejected:
    the fact stays, the staged rows move to the table ``rejected_sales``, and a
    corrected batch can be loaded for the same date.
    """
    staging = _staged_sales(store, raw, settings)
    try:
        facts.assert_valid(facts.validate_staging(staging))
        rows = materialize(facts.sales_fact_rows(
            staging, store.read("product"), store.read("store"), store.read("customer"), store.read("voucher")))
        match = list(facts.FACT_MATCH)
        months = [r[0] for r in rows.select(_month()).distinct().collect()]
        loaded = read_fact(store, months).select(*match).distinct()
        added = materialize(rows.join(loaded, match, "left_anti"))
        gone = None
        if settings.delete_missing:
            gone = materialize(read_fact(store).select(*match).distinct().join(rows.select(*match).distinct(), match, "left_anti"))
        versions = change_fact(store, added, gone)
    except MergeError:
        store.commit({"staging_sales": None, "rejected_sales": store.head().tables["staging_sales"]},
                     run_id=settings.run_id, stage="sales_rejected")
        raise
    n = row_count(store.read("sales_fact", pending=versions))
    store.commit(versions | {"staging_sales": None}, run_id=settings.run_id, stage="sales", rows_out=n)
    return n


def orders_since(raw: dict[str, DataFrame], since: str) -> dict[str, DataFrame]:
    """The orders from ``since`` (midnight UTC) on, with their lines; the
    filter reaches the scan of the orders."""
    orders = raw["shop_orders"].where(F.col("orderdate") >= epoch_seconds(since))
    keys = orders.select(*stg.ORDER_KEY).distinct()
    return raw | {"shop_orders": orders, "order_items": raw["order_items"].join(keys, list(stg.ORDER_KEY), "left_semi")}


def correct_loaded_orders(store: TableStore, source: DataFrame) -> None:
    """Replace loaded orders whose rows differ from those in ``source``.

    Rows are compared as multisets, without the customer key, which names the
    version current at load time. Orders that only one side holds stay as they
    are. Nothing is published when a replacing row lacks a required key.
    """
    compared = [c for c in schemas.SALES_FACT.fieldNames() if c not in ("customer_key", "order_id")]
    source = materialize(source)
    changed = materialize(changed_groups(read_fact(store), source, ["order_id"], compared))
    versions = change_fact(store, materialize(source.join(changed, "order_id", "left_semi")), changed, ("order_id",))
    store.commit(versions, stage="correct_orders")


def erase_expired_customers(store: TableStore, keep_since: str) -> None:
    """Erase customers without an order since ``keep_since`` (midnight UTC).

    A customer is an e-mail, with all versions. Expired ones leave the customer
    dimension, their e-mails and names leave the stored orders (so that no later
    load brings them back), and their sales go to the unknown customer. The
    three tables are published together.
    """
    known = store.read("customer").where(F.col("customer_key") != 0)
    orders = store.read("raw_shop_orders")
    email = lower_email("email")
    sold = read_fact(store).where(F.col("date_key") >= int(keep_since.replace("-", ""))).select("customer_key").distinct()
    recent = orders.where(F.col("orderdate") >= epoch_seconds(keep_since)).select(email.alias("customer_email"))
    active = known.join(sold, "customer_key", "left_semi").select("customer_email").unionByName(recent).distinct()
    everyone = known.select("customer_email").unionByName(
        orders.where(F.col("email").isNotNull()).select(email.alias("customer_email"))).distinct()
    expired = materialize(everyone.join(active, "customer_email", "left_anti"))
    keys = materialize(known.join(expired, "customer_email", "left_semi").select("customer_key").distinct())
    freed = materialize(read_fact(store).join(keys, "customer_key", "left_semi").withColumn("customer_key", F.lit(0).cast("long")))
    versions = change_fact(store, freed, keys, ("customer_key",))
    gone = expired.select(F.col("customer_email").alias("_gone"))
    marked = orders.join(gone, email == F.col("_gone"), "left")
    clear = lambda c: F.when(F.col("_gone").isNull(), F.col(c)).alias(c)
    personal = ("email", "namefirst", "namelast")
    versions["raw_shop_orders"] = store.write(
        "raw_shop_orders", marked.select(*[clear(c) if c in personal else F.col(c) for c in orders.columns]))
    versions["customer"] = store.write("customer", store.read("customer").join(keys, "customer_key", "left_anti"))
    store.commit(versions, stage="erase_customers")


def load_payments(store: TableStore, payments: DataFrame, orders: DataFrame) -> None:
    """Publish the payments fact: one row for each payment, whatever its
    status, with the store and customer keys of the sales fact."""
    emails = orders.groupBy(*stg.ORDER_KEY).agg(F.min(lower_email("email")).alias("email"))
    current = store.read("customer").where(F.col("current_row_indicator") == "Current")
    paid = epoch_to_local(F.unix_seconds("paid_at"))
    rows = payments.join(emails, list(stg.ORDER_KEY), "left")
    rows = lookup_smallest_key(rows, store.read("store"), "storenr", "store_number", "store_key")
    rows = lookup_smallest_key(rows, current, "email", "customer_email", "customer_key", default=0)
    rows = rows.select(
        "payment_id", date_key(paid).alias("date_key"), time_of_day(paid).alias("time_of_day"), "store_key",
        "customer_key", composite_id("orderid", "storenr").alias("order_id"), "method", "status", "amount")
    store.replace({"payments_fact": rows}, stage="payments")


def load_calendar_lines(store: TableStore, lines: DataFrame) -> None:
    """Add the days of a raw calendar file to the date dimension.

    Stored days stay as they are. Unreadable lines are kept with their numbers
    in ``rejected_calendar_lines``; date staging grows and is never cleared.
    """
    days, unreadable = files.parse_lines(lines, schemas.CALENDAR_DAYS)
    staged = materialize(stg.date_staging(days))
    waiting = store.read_or_empty("staging_date", schemas.DATE_DIM)
    store.replace({
        "date": dims.merge_dates(store.read("date"), staged).table,
        "staging_date": waiting.unionByName(staged),
        "rejected_calendar_lines": unreadable,
    }, stage="calendar")


def publish_merge(store: TableStore, dimension: str, result: MergeResult) -> DataFrame:
    """Replace one dimension, carry its greatest key on and clear its staging."""
    store.commit(
        {dimension: store.write(dimension, result.table), f"staging_{dimension}": None}, stage=f"merge_{dimension}",
        high_water={dimension: result.high_water()} if dimension in SURROGATES else None)
    return store.read(dimension)


# --------------------------------------------------------- nightly load

def nightly_load(
    spark: SparkSession,
    source_dir: str,
    root: str,
    settings: LoadSettings | None = None,
    previous_state_dir: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run (or resume) the whole load of ``settings.load_date``.

    ``source_dir`` holds the operational tables and the calendar file;
    ``root`` is the warehouse folder, initialised from ``previous_state_dir``
    (or empty) on first use. Finished stages of the same run are skipped.
    ``stop_after`` ends the run after the named stage.
    Returns one (stage, status, rows_out) row per stage.
    """
    settings = settings or LoadSettings()
    store = TableStore(spark, root)
    if not store.history():
        init_warehouse(store, SourceTables(spark, previous_state_dir) if previous_state_dir else None)
    source = SourceTables(spark, source_dir)
    report = []
    for stage in STAGES:
        done = store.finished(settings.run_id)
        if stage in done:
            report.append((stage, "skipped", done[stage]))
            continue
        if stop_after is not None and STAGES.index(stage) > STAGES.index(stop_after):
            break
        if stage == "extract":
            folder = f"{root.rstrip('/')}/extract/{settings.run_id}-{uuid.uuid4().hex[:8]}"
            written = files.extract_tables({t: source.table(t) for t in RAW}, {t: f"{folder}/{t}" for t in RAW})
            n = sum(written.values())
            store.commit(
                {f"extract_{t}": f"{folder}/{t}" for t in RAW}, run_id=settings.run_id, stage="extract",
                rows_out=n, formats={f"extract_{t}": "csv-snapshot" for t in RAW},
            )
        elif stage == "land":
            head = store.head()
            base = root.rstrip("/")
            paths = {t: f"{base}/raw_{t}/v-{uuid.uuid4().hex[:16]}" for t in RAW}
            landed = run_concurrently({
                t: (lambda t=t: files.land_snapshot(
                    spark, head.tables[f"extract_{t}"], schemas.RAW_SCHEMAS[t], paths[t],
                    f"{base}/rejects/{settings.run_id}/{t}-{uuid.uuid4().hex[:8]}", t,
                ))
                for t in RAW
            })
            versions = {f"raw_{t}": paths[t] for t in RAW}
            n = sum(ok for ok, _bad in landed.values())
            store.commit(versions, run_id=settings.run_id, stage="land", rows_out=n)
        elif stage == "dimensions":
            raw = {t: store.read(f"raw_{t}") for t in RAW}
            rep = load_dimensions(store, raw, source.calendar_days, settings)
            n = sum(r[1] for r in rep)
        else:
            raw = {t: store.read(f"raw_{t}") for t in RAW}
            try:
                n = load_sales_fact(store, raw, settings)
            except MergeError:
                # The next run may bring a corrected extract: begin anew.
                store.roll_back(settings.run_id, DIMENSIONS)
                raise
        report.append((stage, "done", n))
    return spark.createDataFrame(report, REPORT_SCHEMA)


# ------------------------------------------------------ idempotence check

def reload_idempotence(spark: SparkSession, source: SourceTables, settings: LoadSettings | None = None) -> DataFrame:
    """Apply the date, voucher, product and store merges and the fact sync
    twice with the same staged source; report whether the second pass
    changed anything (multiset comparison)."""
    settings = settings or LoadSettings()
    orders, items = source.shop_orders, source.order_items
    date_src = stg.date_staging(source.calendar_days)
    voucher_src = stg.voucher_staging(spark, settings.provider)
    store_src = stg.store_staging(source.stores)
    # Both passes read these several times; building them joins all order lines.
    staged = run_concurrently({
        "product": lambda: materialize(stg.product_staging(items, orders)),
        "fact": lambda: materialize(facts.resolved_fact_rows(source, settings.load_date, settings.provider)),
    })
    product_src, fact_src = staged["product"], staged["fact"]
    merges = {
        "merge_dates_insert_only": (dims.empty_date_dimension(spark), lambda t: dims.merge_dates(t, date_src).table),
        "merge_vouchers_junk": (dims.seeded_voucher_dimension(spark), lambda t: dims.merge_vouchers(t, voucher_src).table),
        "merge_products_scd1": (source.wh_product, lambda t: dims.merge_products(t, product_src).table),
        "merge_stores_soft_delete": (source.wh_store, lambda t: dims.merge_stores(t, store_src).table),
        "sync_sales_fact": (source.wh_sales_fact, lambda t: facts.sync_sales_fact(t, fact_src).table),
    }

    def check(name: str) -> tuple:
        target, apply = merges[name]
        first = materialize(apply(target))
        second = materialize(apply(first))
        return (name, row_count(first), row_count(second), not same_rows(first, second))

    # The five merges are independent, so they run as concurrent jobs.
    done = run_concurrently({name: (lambda name=name: check(name)) for name in merges})
    rows = [done[name] for name in merges]
    return spark.createDataFrame(rows, "merge_name string, rows_first bigint, rows_second bigint, changed boolean")


# ------------------------------------------------------- jobs over a folder

def _fresh_store(spark: SparkSession, source_dir: str) -> TableStore:
    store = TableStore(spark, work_folder(spark, "warehouse"))
    init_warehouse(store, SourceTables(spark, source_dir))
    return store


def run_load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, source_dir)
    t = SourceTables(spark, source_dir)
    raw = {n: t.table(n) for n in RAW}
    report = load_dimensions(store, raw, t.calendar_days, LoadSettings())
    return spark.createDataFrame(report, DIMENSION_REPORT_SCHEMA)


def run_load_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, source_dir)
    t = SourceTables(spark, source_dir)
    raw = {n: t.table(n) for n in RAW}
    settings = LoadSettings()
    load_dimensions(store, raw, t.calendar_days, settings)
    load_sales_fact(store, raw, settings)
    return read_fact(store)


def load_new_orders(store: TableStore, source: SourceTables, since: str, settings: LoadSettings) -> None:
    """Load only the orders since the last load, dimensions first."""
    raw = orders_since({n: source.table(n) for n in RAW}, since)
    if "dimensions" not in store.finished(settings.run_id):
        load_dimensions(store, raw, source.calendar_days, settings)
    load_sales_fact(store, raw, settings)


def run_nightly_incremental_load(spark: SparkSession, source_dir: str, since: str = PREVIOUS_LOAD) -> DataFrame:
    store = _fresh_store(spark, source_dir)
    load_new_orders(store, SourceTables(spark, source_dir), since, LoadSettings.only_new_orders())
    return read_fact(store)


def run_load_dimensions_incremental(spark: SparkSession, source_dir: str, since: str = PREVIOUS_LOAD) -> DataFrame:
    """Load all dimensions from the orders since the last load."""
    t = SourceTables(spark, source_dir)
    raw = orders_since({n: t.table(n) for n in RAW}, since)
    report = load_dimensions(_fresh_store(spark, source_dir), raw, t.calendar_days, LoadSettings.only_new_orders())
    return spark.createDataFrame(report, DIMENSION_REPORT_SCHEMA)


def run_repeatable_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all dimensions by rules that suit full extracts every night."""
    t = SourceTables(spark, source_dir)
    raw = {n: t.table(n) for n in RAW}
    report = load_dimensions(_fresh_store(spark, source_dir), raw, t.calendar_days, LoadSettings.repeated_full_loads())
    return spark.createDataFrame(report, DIMENSION_REPORT_SCHEMA)


def run_correct_loaded_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, source_dir)
    correct_loaded_orders(store, facts.resolved_fact_rows(SourceTables(spark, source_dir)))
    return read_fact(store)


def run_erase_expired_customers(spark: SparkSession, source_dir: str, keep_since: str = "2023-01-01") -> DataFrame:
    store = _fresh_store(spark, source_dir)
    store.replace({"raw_shop_orders": SourceTables(spark, source_dir).shop_orders}, stage="land_orders")
    erase_expired_customers(store, keep_since)
    return read_fact(store)


def run_load_payments_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    store = _fresh_store(spark, source_dir)
    raw = {n: t.table(n) for n in RAW}
    load_dimensions(store, raw, t.calendar_days, LoadSettings())
    load_payments(store, t.payments, t.shop_orders)
    return store.read("payments_fact")


def run_load_calendar_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add a newer calendar file to the days of the one loaded before."""
    t = SourceTables(spark, source_dir)
    store = _fresh_store(spark, source_dir)
    publish_merge(store, "date", dims.merge_dates(store.read("date"), stg.date_staging(t.calendar_days)))
    load_calendar_lines(store, t.calendar_export)
    return store.read("date")


def run_nightly_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_folder(spark, "warehouse")
    return nightly_load(spark, source_dir, root, LoadSettings(), previous_state_dir=source_dir)


def run_reload_idempotence_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return reload_idempotence(spark, SourceTables(spark, source_dir))


def run_extract_source_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    folder = work_folder(spark, "extract")
    written = files.extract_tables({n: t.table(n) for n in RAW}, {n: f"{folder}/{n}" for n in RAW})
    return spark.createDataFrame(list(written.items()), "table_name string, rows_written bigint")


def run_land_raw_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    folder = work_folder(spark, "landing")
    files.extract_tables({n: t.table(n) for n in RAW}, {n: f"{folder}/csv/{n}" for n in RAW})
    rows = []
    for n in RAW:
        ok, bad = files.land_snapshot(
            spark, f"{folder}/csv/{n}", schemas.RAW_SCHEMAS[n], f"{folder}/parquet/{n}", f"{folder}/rejects/{n}", n
        )
        rows.append((n, ok, bad))
    return spark.createDataFrame(rows, "table_name string, rows_landed bigint, rows_rejected bigint")


# ------------------------------------------ reference SQL (DuckDB dialect)

_NEW_ORDERS = "WITH shop_orders AS (SELECT * FROM main.shop_orders WHERE orderdate >= epoch(TIMESTAMP '2024-07-01'))"

# What a batch lacks is neither deleted nor flagged.
_MERGED_PRODUCTS = dims.MERGE_PRODUCTS_SCD1_SQL.replace(
    "s.product_name FROM wh_product t JOIN s", "coalesce(s.product_name, t.product_name) FROM wh_product t LEFT JOIN s")

NIGHTLY_INCREMENTAL_LOAD_SQL = f"""
{_NEW_ORDERS},
src AS ({facts.SALES_FACT_ROWS_SQL.replace(dims.MERGE_PRODUCTS_SCD1_SQL, _MERGED_PRODUCTS)})
SELECT {facts._FACT_COLUMNS} FROM wh_sales_fact
UNION ALL
SELECT {facts._FACT_COLUMNS} FROM src
WHERE (src.order_id, src.date_key) NOT IN (SELECT (order_id, date_key) FROM wh_sales_fact)
"""

_COMPARED = facts._FACT_COLUMNS.replace("customer_key, ", "")

CORRECT_LOADED_ORDERS_SQL = f"""
WITH src AS ({facts.SALES_FACT_ROWS_SQL}),
old AS (SELECT order_id, list(rows ORDER BY rows) AS held FROM (
          SELECT order_id, CAST(({_COMPARED}) AS VARCHAR) AS rows FROM wh_sales_fact) GROUP BY order_id),
new AS (SELECT order_id, list(rows ORDER BY rows) AS held FROM (
          SELECT order_id, CAST(({_COMPARED}) AS VARCHAR) AS rows FROM src) GROUP BY order_id),
changed AS (SELECT order_id FROM old JOIN new USING (order_id) WHERE old.held <> new.held)
SELECT {facts._FACT_COLUMNS} FROM wh_sales_fact WHERE order_id NOT IN (SELECT order_id FROM changed)
UNION ALL
SELECT {facts._FACT_COLUMNS} FROM src WHERE order_id IN (SELECT order_id FROM changed)
"""

ERASE_EXPIRED_CUSTOMERS_SQL = f"""
WITH active AS (
  SELECT lower(email) AS e FROM shop_orders WHERE orderdate >= epoch(TIMESTAMP '2023-01-01') AND email IS NOT NULL
  UNION SELECT c.customer_email FROM wh_sales_fact f JOIN wh_customer c USING (customer_key)
        WHERE f.date_key >= 20230101 AND customer_key <> 0
),
gone AS (SELECT customer_key FROM wh_customer WHERE customer_key <> 0 AND customer_email NOT IN (SELECT e FROM active))
SELECT * REPLACE (CASE WHEN customer_key IN (SELECT customer_key FROM gone) THEN 0 ELSE customer_key END AS customer_key)
FROM wh_sales_fact
"""

LOAD_PAYMENTS_FACT_SQL = f"""
WITH e AS (SELECT orderid, storenr, min(lower(email)) AS email FROM shop_orders GROUP BY ALL),
s AS (SELECT store_number, min(store_key) AS store_key FROM ({dims.MERGE_STORES_SOFT_DELETE_SQL}) GROUP BY ALL),
c AS (SELECT customer_email, min(customer_key) AS customer_key FROM ({dims.MERGE_CUSTOMER_SCD2_SQL})
      WHERE current_row_indicator = 'Current' GROUP BY ALL)
SELECT payment_id, CAST(strftime(paid_at, '%Y%m%d') AS INT) AS date_key, strftime(paid_at, '%H:%M:%S') AS time_of_day,
       store_key, coalesce(customer_key, 0) AS customer_key, concat(p.orderid, '-', p.storenr) AS order_id,
       method, status, amount
FROM payments p LEFT JOIN e USING (orderid, storenr)
LEFT JOIN s ON s.store_number = p.storenr LEFT JOIN c ON c.customer_email = e.email
"""

_DAY_VALUES = "string_split(replace(line, '\"', ''), ';')"
_DAY_COLUMNS = ", ".join(
    f"{_DAY_VALUES}[list_position((SELECT names FROM header), '{f.name}')] AS {f.name}" for f in schemas.CALENDAR_DAYS.fields)
_NUMBERS = [f.name for f in schemas.CALENDAR_DAYS.fields if f.dataType == T.IntegerType()]

LOAD_CALENDAR_EXPORT_SQL = f"""
WITH header AS (SELECT string_split(replace(replace(line, '\"', ''), ' ', '_'), ';') AS names FROM calendar_export WHERE line_no = 1),
raw AS (SELECT {_DAY_COLUMNS} FROM calendar_export WHERE line_no > 1 AND len({_DAY_VALUES}) = 24),
calendar_days AS (
  SELECT * REPLACE ({", ".join(f"TRY_CAST({c} AS INT) AS {c}" for c in _NUMBERS)}) FROM raw
  WHERE {" AND ".join(f"TRY_CAST({c} AS INT) IS NOT NULL" for c in _NUMBERS)}),
loaded AS ({stg.DATE_STAGING_SQL.replace("FROM calendar_days", "FROM main.calendar_days")})
SELECT * FROM loaded
UNION ALL
SELECT * FROM ({stg.DATE_STAGING_SQL}) WHERE date_key NOT IN (SELECT date_key FROM loaded)
"""
