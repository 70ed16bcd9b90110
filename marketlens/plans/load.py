"""Loading jobs: table resets, defaults, surrogate keys, the listing upsert
and the full load of the ten exports with quarantine of rule-breaking rows."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import as_timestamp, utc_now
from marketlens.functions.money import exact_total, fits_money
from marketlens.functions.text import norm_enum
from marketlens.operators.latest import latest_by
from marketlens.operators.merge import merge_by_key
from marketlens.operators.ranking import global_row_number
from marketlens.plans import quality
from marketlens.plans.hierarchy import paths_of
from marketlens.schema import (DEFAULTS, ENUMS, FOREIGN_KEYS, MARKETPLACE_TABLES, PRIMARY_KEYS, SCHEMAS,
                               STORED_COLUMNS, UNIQUE)
from marketlens.session import cut_lineage, fresh_dir, remove_own_dir
from marketlens.sinks.storage import replace_table, write_bucketed
from marketlens.sources.tables import read_table, table_path

# Characters that a category's stored path may have.
MAX_PATH = 512


# --- table reset -----------------------------------------------------------------------------


def declared_schema(table: str, exported: T.StructType) -> T.StructType:
    """The exported columns plus the stored columns the table declares."""
    fields = list(exported.fields)
    for name, column, dtype, after in STORED_COLUMNS:
        if name == table:
            pos = [f.name for f in fields].index(after) + 1
            fields.insert(pos, T.StructField(column, dtype, True))
    return T.StructType(fields)


def reset_tables(spark: SparkSession, schemas: dict[str, T.StructType], database: str) -> DataFrame:
    """Drop and recreate each table empty in ``database``; describe them read back."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, schema in schemas.items():
        name = f"`{database}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet")
    rows = []
    for table in schemas:
        name = f"`{database}`.`{table}`"
        n_rows = spark.table(name).count()
        for i, col in enumerate(spark.catalog.listColumns(table, database), start=1):
            rows.append((table, i, col.name, col.dataType.lower(), n_rows))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, n_rows bigint")


def reset_marketplace_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Drop and recreate the ten marketplace tables, empty, in ``database``,
    with the columns and types of the exported files plus the stored
    ``sale_total`` and ``hierarchy_path``; returns their columns as read back
    from the catalog. Without a name the tables go to a new database."""
    schemas = {t: declared_schema(t, spark.read.parquet(table_path(root, t)).schema) for t in MARKETPLACE_TABLES}
    return reset_tables(spark, schemas, database or f"marketplace_{uuid.uuid4().hex}")


# --- defaults and keys -------------------------------------------------------------------------


def default_value(kind: str, now: dt.datetime) -> Column:
    if kind == "false":
        return F.lit(False)
    if kind == "today":
        return F.lit(now.date())
    return F.lit(now).cast("timestamp")


def with_defaults(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Fill the table's defaulted columns where they are null (omitted)."""
    fills = {c: F.coalesce(F.col(c), default_value(kind, now))
             for c, kind in DEFAULTS.get(table, {}).items() if c in df.columns}
    return df.withColumns(fills) if fills else df


def fill_load_defaults(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Sales with an omitted sale date get the load date (the date of ``now``,
    UTC); every other value, and every repeated row, is kept as it is."""
    now = as_timestamp(now) if now is not None else utc_now()
    sales = read_table(spark, root, "purchases")
    return sales.withColumn("sale_date", F.coalesce(F.col("sale_date"), F.lit(now.date())))


def assign_surrogate_keys(new_rows: DataFrame, existing: DataFrame, key: str = "product_id",
                          order=("created_at", "product_id")) -> DataFrame:
    """Fresh 64-bit ids for ``new_rows``: the largest existing id plus 1, 2, ...
    in ``order``, with no gaps. The numbering runs across range partitions,
    never through a single-partition window."""
    top = existing.agg(F.max(key)).first()[0] or 0
    columns = list(dict.fromkeys([key, *order]))
    numbered = global_row_number(new_rows.select(*columns), [], list(order), "_n")
    return numbered.select(F.col(key), (F.lit(top).cast("long") + F.col("_n")).cast("long").alias("new_id"))


# --- listing upsert ------------------------------------------------------------------------------

LISTING_COLUMNS = ["post_id", "product_id", "seller_id", "post_price", "post_status", "created_at", "updated_at"]
LISTING_SCHEMA = T.StructType([f for f in SCHEMAS["posts"].fields])
VALUE_COLUMNS = ["product_id", "seller_id", "post_price", "post_status"]


def merged_listings(current: DataFrame, batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Insert new listings, overwrite changed ones and keep the rest; a listing
    keeps its created_at, and updated_at moves to ``now`` only when one of its
    values really changed (null equals null)."""
    return merge_by_key(current.select(*LISTING_COLUMNS), batch.select(*LISTING_COLUMNS), ["post_id"],
                        VALUE_COLUMNS, stamp_column="updated_at", now=now)


def upsert_listings(spark: SparkSession, table_path: str, batch: DataFrame, now=None) -> None:
    """Merge ``batch`` (one version per listing) into the listings table at
    ``table_path``: the merged table is staged, then written in its place."""
    now = as_timestamp(now) if now is not None else utc_now()
    current = spark.read.schema(LISTING_SCHEMA).parquet(table_path)
    merged = merged_listings(current, batch.select(*LISTING_COLUMNS), now)
    replace_table(spark, merged, table_path, fresh_dir(spark, "listings-stage"), LISTING_SCHEMA)


# --- full load ------------------------------------------------------------------------------------

# How versioned or repeated export rows reduce to one row per key.
VERSION_ORDER = {"posts": ["updated_at"], "item_history": ["recorded_at"]}


def _reduced(df: DataFrame, table: str) -> DataFrame:
    """One row per version group or set of copies, dealt out by ``_part``: the key,
    or a hash where there is none."""
    keys = PRIMARY_KEYS[table]
    if table in VERSION_ORDER:
        cols = [c for c in df.columns if c not in keys]
        latest = latest_by(df, keys, VERSION_ORDER[table], cols).select(*df.columns)
        return latest.withColumn("_part", F.xxhash64(*keys)).repartition("_part")
    # copies share a key, so that one shuffle serves this and the joins by key
    return df.withColumn("_part", F.coalesce(F.col(keys[0]), F.xxhash64(*df.columns))).repartition("_part").dropDuplicates()


def _normalized(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    df = with_defaults(df, table, now)
    enums = {c: norm_enum(c) for c in ENUMS.get(table, {})}
    return df.withColumns(enums) if enums else df


def load_order() -> list[str]:
    """The tables, each after those it refers to."""
    order: list[str] = []
    while len(order) < len(MARKETPLACE_TABLES):
        order += [t for t in MARKETPLACE_TABLES if t not in order and all(
            parent in order or parent == t for child, _, parent, _ in FOREIGN_KEYS if child == t)]
    return order


def _flag_orphans(rows: DataFrame, column: str, parents: DataFrame, pkey: str) -> DataFrame:
    """Add the reference rule to rows whose ``column`` names no row of ``parents``."""
    known = parents.select(F.col(pkey).alias("_ref")).distinct()
    refs = rows.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    orphans = refs.join(known, "_ref", "left_anti").withColumn("_orphan", F.lit(True))
    rule = F.array(F.lit(f"foreign_key:{column}"))
    return (rows.join(orphans, F.col(column) == F.col("_ref"), "left")
            .withColumn("_rules", F.when(F.col("_orphan"), F.array_union("_rules", rule)).otherwise(F.col("_rules")))
            .drop("_ref", "_orphan"))


def _flag_values(rows: DataFrame, table: str, parents: dict[str, DataFrame], path: str) -> DataFrame:
    """Add the rules that take other rows to check: keys that repeat, unique texts that
    are shared, and references that name no row of ``parents``.

    Only the column in question travels to each check. Its finds are a rule and the
    value that breaks it; they are written under ``path`` and meet the whole rows by
    ``_part``, which files both, so that the whole rows stay in place.
    """
    key = PRIMARY_KEYS[table][0]
    found, checks = [], []
    if table not in VERSION_ORDER:
        checks.append(("primary_key", key))
        found.append(rows.where(F.col(key).isNotNull()).groupBy("_part", F.col(key).alias("value"))
                     .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_part", F.lit("primary_key").alias("rule"), "value"))
    if table in UNIQUE:
        checks += [(f"unique:{c}", key) for c in UNIQUE[table]]
        value = F.col("row_key").cast("long")
        found.append(quality.unique_violations_of({table: rows}).select(value.alias("_part"), "rule", value.alias("value")))
    for child, column, parent, pkey in FOREIGN_KEYS:
        if child == table and parent != table:
            checks.append((f"foreign_key:{column}", column))
            found.append(rows.select("_part", F.col(column).alias("value")).where(F.col("value").isNotNull())
                         .join(parents[parent].select(F.col(pkey).alias("value")), "value", "left_anti")
                         .select("_part", F.lit(f"foreign_key:{column}").alias("rule"), "value"))
    if not found:
        return rows.drop("_part")
    faults = reduce(DataFrame.unionByName, found).groupBy("_part").agg(F.collect_set(F.struct("rule", "value")).alias("_found"))
    broken = [F.when(F.array_contains("_found", F.struct(F.lit(rule).alias("rule"), F.col(column).alias("value"))), F.lit(rule))
              for rule, column in checks]
    # hashing the finds leaves the whole rows unsorted
    return (rows.join(write_bucketed(faults, path, ["_part"]).hint("shuffle_hash"), "_part", "left")
            .withColumn("_rules", F.concat("_rules", F.array_compact(F.array(*broken)))).drop("_part", "_found"))


def _settle_categories(rows: DataFrame) -> DataFrame:
    """Flag categories under a flagged parent, or with a path too long to
    store, until no further one is found."""
    def good() -> DataFrame:
        return rows.where(F.size("_rules") == 0)

    left = good().count()
    while True:
        before = left
        rows = cut_lineage(_flag_orphans(rows, "parent_id", good(), "category_id"))
        left = good().count()
        if left == before:
            long = (paths_of(good()).where(F.length("hierarchy_path") > MAX_PATH)
                    .select(F.col("category_id").alias("_id"), F.lit(True).alias("_long")))
            rule = F.array(F.lit("length:hierarchy_path"))
            rows = cut_lineage(rows.join(long, F.col("category_id") == F.col("_id"), "left")
                               .withColumn("_rules", F.when(F.col("_long"), F.array_union("_rules", rule)).otherwise(F.col("_rules")))
                               .drop("_id", "_long"))
            left = good().count()
            if left == before:
                return rows


def marketplace_load(spark: SparkSession, root: str, target: str | None = None, now=None) -> DataFrame:
    """Load the ten exports into typed tables under ``target``: versions and
    copies reduced to one row per key, defaults filled, enumerations
    normalised, stored columns computed. Rows that break a declared rule
    (required, positive, domain, length, range, key, unique or reference) go
    to a quarantine table with their rules instead. Returns per table the rows
    read, loaded and quarantined."""
    now = as_timestamp(now) if now is not None else utc_now()
    target = target or fresh_dir(spark, "marketplace")
    raw = {t: read_table(spark, root, t) for t in MARKETPLACE_TABLES}
    prepared = {t: _normalized(_reduced(raw[t], t), t, now) for t in MARKETPLACE_TABLES}

    rule_sets = [quality.not_null_rules, quality.positive_rules, quality.enum_rules, quality.bound_rules]
    flagged = {}
    for t, df in prepared.items():
        rules = [r for rs in rule_sets for r in rs(t)] + [("primary_key", quality.row_key(t).isNull())]
        flagged[t] = df.withColumn("_rules", F.array_compact(F.array(*[
            F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])))

    # Each table's reduced rows are landed once; flagged, they are split into
    # the loaded table and its quarantined rows. Parents load first, so a row
    # whose parent was quarantined is quarantined as well.
    quarantine_path = f"{target}/_quarantine"
    flagged_root = fresh_dir(spark, "load-flagged")
    counts, rejected = [], []
    for t in load_order():
        parents = {parent: spark.read.parquet(f"{target}/{parent}")
                   for child, _, parent, _ in FOREIGN_KEYS if child == t and parent != t}
        f = _flag_values(write_bucketed(flagged[t], f"{flagged_root}/{t}", ["_part"]), t, parents, f"{flagged_root}/{t}-faults")
        if t == "categories":
            f = _settle_categories(f)
        good = f.where(F.size("_rules") == 0).drop("_rules")
        if t == "purchases":
            total = exact_total("quantity", "unit_price")
            good = good.withColumn("sale_total", F.when(fits_money(total), total.cast("decimal(10,2)")))
        if t == "categories":
            good = good.join(paths_of(good).select("category_id", "hierarchy_path"), "category_id", "left")
        schema = declared_schema(t, SCHEMAS[t])
        good.select(*[x.name for x in schema.fields]).write.mode("overwrite").parquet(f"{target}/{t}")
        rejected.append(f.where(F.size("_rules") > 0).select(
            F.lit(t).alias("table_name"), quality.row_key(t).alias("row_key"), F.col("_rules").alias("rules"),
            F.to_json(F.struct(*[F.col(c) for c in raw[t].columns])).alias("row")))
        counts.append(raw[t].select(F.lit(t).alias("table_name"), F.lit(1).alias("i"), F.lit(0).alias("l")))
        counts.append(spark.read.parquet(f"{target}/{t}")
                      .select(F.lit(t).alias("table_name"), F.lit(0).alias("i"), F.lit(1).alias("l")))
    quarantine = rejected[0]
    for r in rejected[1:]:
        quarantine = quarantine.unionByName(r)
    quarantine.write.mode("overwrite").option("compression", "zstd").parquet(quarantine_path)
    remove_own_dir(spark, flagged_root)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    per_table = out.groupBy("table_name").agg(F.sum("i").alias("n_input"), F.sum("l").alias("n_loaded"))
    quarantined = spark.read.parquet(quarantine_path).groupBy("table_name") \
        .agg(F.count(F.lit(1)).alias("n_quarantined"))
    return per_table.join(quarantined, "table_name", "left").select(
        "table_name", F.col("n_input").cast("long"), F.col("n_loaded").cast("long"),
        F.coalesce("n_quarantined", F.lit(0)).cast("long").alias("n_quarantined"))


FILL_LOAD_DEFAULTS_SQL = """
SELECT sale_id, buyer_id, post_id, quantity, unit_price,
       coalesce(sale_date, CAST(timezone('UTC', current_timestamp) AS DATE)) AS sale_date, sale_status
FROM purchases
"""

RESET_MARKETPLACE_TABLES_SQL = """
WITH base AS (
  SELECT table_name, ordinal_position AS pos, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
           WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN ('members', 'categories', 'products', 'posts', 'purchases', 'item_history',
                       'payment_methods', 'payments', 'carriers', 'shipments')),
placed AS (
  SELECT table_name,
         CASE WHEN table_name = 'purchases' AND pos > 5 THEN pos + 1
              WHEN table_name = 'categories' AND pos > 3 THEN pos + 1 ELSE pos END AS position,
         column_name, data_type FROM base
  UNION ALL SELECT 'purchases', 6, 'sale_total', 'decimal(10,2)'
  UNION ALL SELECT 'categories', 4, 'hierarchy_path', 'string')
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, CAST(0 AS BIGINT) AS n_rows
FROM placed
"""
