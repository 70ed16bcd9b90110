"""Member accounts that belong to one person: finding and merging them.

Clusters of likely duplicates link two accounts when their e-mail addresses match
ignoring case, accents and outer white space, or their phone numbers carry the
same digits (at least eight). Merging goes by the e-mail address alone, which is
declared unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import digits_only, fold_key
from marketlens.operators.components import connected_components
from marketlens.operators.latest import latest_by
from marketlens.session import fresh_dir
from marketlens.sources.tables import read_table

MIN_PHONE_DIGITS = 8


def duplicate_clusters_of(members: DataFrame) -> DataFrame:
    """customer_id, cluster_id, cluster_size for members linked by e-mail or phone into groups of two or more."""
    accounts = members.select("customer_id", "customer_email", "customer_phone") \
        .where(F.col("customer_id").isNotNull())
    email = fold_key("customer_email")
    phone = digits_only("customer_phone")
    keys = (accounts.select("customer_id", F.concat(F.lit("e:"), email).alias("key"))
            .where(email.isNotNull())
            .unionByName(accounts.select("customer_id", F.concat(F.lit("p:"), phone).alias("key"))
                         .where(F.length(phone) >= MIN_PHONE_DIGITS)))
    comps = connected_components(keys, "customer_id", "key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component")
            .select("customer_id", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long")))


def member_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Members grouped into clusters of likely duplicates (two or more accounts),
    each labelled by the smallest customer_id in it."""
    return duplicate_clusters_of(read_table(spark, root, "members"))


# Columns that refer to a member.
REFERENCES = {"posts": "seller_id", "purchases": "buyer_id", "payment_methods": "customer_id"}
DETAILS = ["first_name", "last_name", "customer_address", "birth_date", "customer_phone"]


def merged_accounts(members: DataFrame) -> DataFrame:
    """``customer_id`` of every account and ``merged_into``, the account that stays:
    the smallest id with the same e-mail address. A blank address joins nobody."""
    email = fold_key("customer_email")
    accounts = members.groupBy("customer_id").agg(F.min(F.when(email != "", email)).alias("email"))
    stays = accounts.where("email IS NOT NULL").groupBy("email").agg(F.min("customer_id").alias("merged_into"))
    # accounts without an address skip the join, where they would all share the null key
    return (accounts.where("email IS NOT NULL").join(stays, "email").select("customer_id", "merged_into")
            .unionByName(accounts.where("email IS NULL").select("customer_id", F.col("customer_id").alias("merged_into"))))


def merged_details(members: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per person: each detail from the smallest account that states it."""
    def stated(name: str):
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.struct("customer_id", name))).alias(name)

    return (members.join(accounts, "customer_id").groupBy(F.col("merged_into").alias("customer_id"))
            .agg(F.min_by("customer_email", F.struct("customer_id", "customer_email")).alias("customer_email"), *map(stated, DETAILS),
                 F.coalesce(F.bool_or("is_seller"), F.lit(False)).alias("is_seller"),
                 F.count_distinct("customer_id").alias("n_accounts")))


def move_references(rows: DataFrame, column: str, accounts: DataFrame) -> DataFrame:
    """``rows`` with ``column`` naming the account that stays. Only accounts that go are
    looked up; other references, to unknown members as well, stay as they are."""
    gone = accounts.where("customer_id <> merged_into").select(F.col("customer_id").alias("_gone"), F.col("merged_into").alias("_into"))
    return (rows.join(gone, F.col(column) == F.col("_gone"), "left")
            .withColumn(column, F.coalesce("_into", column)).select(*rows.columns))


def merge_duplicate_members(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the accounts that share an e-mail address, and count what each person has.

    Writes under ``target`` (a fresh folder when omitted): ``merged_accounts`` (which
    account went into which), ``members``, and ``posts``, ``purchases`` and
    ``payment_methods`` with their references moved.
    """
    target = target or fresh_dir(spark, "merged-members")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{target}/{name}")
        return spark.read.schema(df.schema).parquet(f"{target}/{name}")

    members = read_table(spark, root, "members")
    accounts = write(merged_accounts(members), "merged_accounts")
    people = write(merged_details(members, accounts), "members")
    moved = {name: write(move_references(read_table(spark, root, name), column, accounts), name)
             for name, column in REFERENCES.items()}
    owned = {"n_listings": latest_by(moved["posts"], ["post_id"], ["updated_at"], ["seller_id"]).select(F.col("seller_id").alias("customer_id")),
             "n_purchases": moved["purchases"].select("sale_id", F.col("buyer_id").alias("customer_id")).dropDuplicates(["sale_id"]),
             "n_payment_methods": moved["payment_methods"].select("payment_method_id", "customer_id").dropDuplicates(["payment_method_id"])}
    for name, rows in owned.items():
        people = people.join(rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)), "customer_id", "left").fillna(0, [name])
    return people


MERGE_DUPLICATE_MEMBERS_SQL = r"""
WITH m AS (SELECT *, nullif(lower(strip_accents(regexp_replace(customer_email, '^\s+|\s+$', '', 'g'))), '') AS e
           FROM (SELECT DISTINCT * FROM members)),
a AS (SELECT *, CASE WHEN e IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY e) END AS p FROM m),
who AS (SELECT DISTINCT customer_id, p FROM a),
l AS (SELECT p, count(*) AS n FROM (SELECT post_id, arg_max(seller_id, updated_at) AS customer_id FROM posts GROUP BY 1)
      JOIN who USING (customer_id) GROUP BY 1),
b AS (SELECT p, count(DISTINCT sale_id) AS n FROM purchases JOIN who ON buyer_id = customer_id GROUP BY 1),
y AS (SELECT p, count(DISTINCT payment_method_id) AS n FROM payment_methods JOIN who USING (customer_id) GROUP BY 1)
SELECT a.p, arg_min(customer_email, customer_id), arg_min(first_name, customer_id) FILTER (WHERE first_name IS NOT NULL),
  arg_min(last_name, customer_id) FILTER (WHERE last_name IS NOT NULL),
  arg_min(customer_address, customer_id) FILTER (WHERE customer_address IS NOT NULL),
  arg_min(birth_date, customer_id) FILTER (WHERE birth_date IS NOT NULL),
  arg_min(customer_phone, customer_id) FILTER (WHERE customer_phone IS NOT NULL),
  coalesce(bool_or(is_seller), false), count(DISTINCT customer_id),
  coalesce(any_value(l.n), 0), coalesce(any_value(b.n), 0), coalesce(any_value(y.n), 0)
FROM a LEFT JOIN l ON l.p = a.p LEFT JOIN b ON b.p = a.p LEFT JOIN y ON y.p = a.p GROUP BY a.p
"""
