"""Category tree jobs: name lookup, full paths, subtrees, cycles, product
counts and revenue rolled up to every ancestor.

Paths look ever farther up in doubling steps, subtrees are walked down from the
named categories. Cycles, counts and revenue read an ancestor walk: per category,
every category met following parent links, with its distance. All of them stop at
a missing parent or at a node already met, so dirty trees (cycles, self-parents,
unknown parents) terminate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.graph import ancestor_walk, descendants, root_paths
from marketlens.plans.common import completed_sales, current_posts, sales_by_post_month
from marketlens.plans.sales import DEFAULT_CATEGORY, categories_named, monthly_category_ranking, year_sales
from marketlens.sources.tables import read_table

PATH_SEPARATOR = " > "


def _categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "categories")


def category_name_match(spark: SparkSession, root: str, name: str = DEFAULT_CATEGORY) -> DataFrame:
    """Categories whose name equals ``name`` ignoring case, accents and outer
    white space (inner white space must match). Descendants are not included."""
    return categories_named(_categories(spark, root), name).select("category_id", "category_name", "parent_id")


def paths_of(categories: DataFrame, separator: str = PATH_SEPARATOR) -> DataFrame:
    """category_id, hierarchy_path, depth for every category whose parent chain reaches a root."""
    return root_paths(categories).select(
        F.col("node").alias("category_id"), F.array_join("labels", separator).alias("hierarchy_path"),
        (F.size("labels") - 1).alias("depth"))


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each category's path of names from its root (joined by ' > ') and its
    depth; categories on or under a cycle or an unknown parent get none."""
    return paths_of(_categories(spark, root))


def subtree_of(categories: DataFrame, roots: DataFrame) -> DataFrame:
    """root_id, category_id, distance: every category under each root, the root included."""
    return descendants(categories, roots).select(
        F.col("root").alias("root_id"), F.col("node").alias("category_id"), F.col("distance").cast("int"))


def category_descendants(spark: SparkSession, root: str, name: str = DEFAULT_CATEGORY) -> DataFrame:
    """A named category (every node of that name) and everything under it,
    with the fewest steps from it."""
    categories = _categories(spark, root)
    return subtree_of(categories, categories_named(categories, name))


def category_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Categories whose chain of parents returns to themselves, with the
    cycle's smallest id and its length."""
    cycles = ancestor_walk(_categories(spark, root)).cycles
    return cycles.select(F.col("node").alias("category_id"), F.array_min("cycle").alias("cycle_id"),
                         F.size("cycle").cast("int").alias("cycle_length"))


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products per category, directly and with every descendant category."""
    categories = _categories(spark, root)
    nodes = categories.select("category_id").distinct()
    direct = (read_table(spark, root, "products").select("product_id", "category_id")
              .where(F.col("product_id").isNotNull()).distinct()
              .groupBy("category_id").agg(F.count_distinct("product_id").alias("n")))
    walk = ancestor_walk(categories).closure
    total = (walk.join(direct.withColumnRenamed("category_id", "node"), "node")
             .groupBy("ancestor").agg(F.sum("n").alias("n_total")))
    return (nodes.join(direct, "category_id", "left")
            .join(total.withColumnRenamed("ancestor", "category_id"), "category_id", "left")
            .select("category_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_direct"),
                    F.coalesce("n_total", F.lit(0)).cast("long").alias("n_total")))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per category and month, each sale counted in its
    product's category and in every ancestor once. Sales are pre-aggregated to
    (category, month) before they meet the ancestor walk."""
    per_post = sales_by_post_month(completed_sales(read_table(spark, root, "purchases")))
    products = read_table(spark, root, "products").select("product_id", "category_id")
    listings = current_posts(read_table(spark, root, "posts"), ["product_id"]).join(products, "product_id")
    per_category = (per_post.join(listings, "post_id")
                    .groupBy("category_id", "yr", "mes")
                    .agg(F.sum("n_sales").alias("n_sales"), F.sum("total_sales").alias("total_sales")))
    walk = ancestor_walk(_categories(spark, root)).closure
    rolled = (per_category.join(walk.withColumnRenamed("node", "category_id"), "category_id")
              .groupBy(F.col("ancestor").alias("category_id"), "yr", "mes")
              .agg(F.sum("n_sales").alias("n_sales"), F.sum("total_sales").alias("total_sales")))
    return rolled.select("category_id", F.col("yr").cast("int"), F.col("mes").cast("int"),
                         F.col("n_sales").cast("long"), F.col("total_sales").cast("decimal(38,2)"))


def top_sellers_category_subtree(spark: SparkSession, root: str, name: str = DEFAULT_CATEGORY,
                                 year: int = 2020, k: int = 5) -> DataFrame:
    """Top ``k`` sellers per month of ``year`` by completed revenue in a named
    category together with all its descendants."""
    categories = _categories(spark, root)
    subtree = subtree_of(categories, categories_named(categories, name)).select("category_id").distinct()
    return monthly_category_ranking(year_sales(spark, root, year), read_table(spark, root, "posts"),
                                    read_table(spark, root, "products"), subtree, k)


# --- SQL statements of the same results, used to test the jobs -----------------------------

_WALK_SQL = """
RECURSIVE walk(node, ancestor, distance, met) AS (
  SELECT category_id, category_id, 0, [category_id] FROM categories
  UNION ALL
  SELECT w.node, c.parent_id, w.distance + 1, list_append(w.met, c.parent_id)
  FROM walk w JOIN categories c ON c.category_id = w.ancestor
  WHERE c.parent_id IS NOT NULL AND c.parent_id IN (SELECT category_id FROM categories)
    AND NOT list_contains(w.met, c.parent_id))
"""

CATEGORY_PATHS_SQL = f"""WITH {_WALK_SQL},
s AS (SELECT w.node, w.distance, c.category_name, c.parent_id IS NULL AS is_root
      FROM walk w JOIN categories c ON c.category_id = w.ancestor)
SELECT node AS category_id, string_agg(category_name, ' > ' ORDER BY distance DESC) AS hierarchy_path,
       CAST(max(distance) AS INTEGER) AS depth
FROM s GROUP BY node HAVING bool_or(is_root)
"""

CATEGORY_PRODUCT_COUNTS_SQL = f"""WITH {_WALK_SQL},
d AS (SELECT category_id, count(DISTINCT product_id) AS n FROM products GROUP BY 1)
SELECT c.category_id, coalesce(d.n, 0) AS n_direct,
       coalesce((SELECT sum(d2.n) FROM walk w JOIN d d2 ON d2.category_id = w.node
                 WHERE w.ancestor = c.category_id), 0) AS n_total
FROM (SELECT DISTINCT category_id FROM categories) c LEFT JOIN d USING (category_id)
"""

CATEGORY_DESCENDANTS_SQL = f"""WITH {_WALK_SQL}
SELECT w.ancestor AS root_id, w.node AS category_id, CAST(w.distance AS INTEGER) AS distance
FROM walk w JOIN categories r ON r.category_id = w.ancestor
WHERE lower(strip_accents(trim(r.category_name))) = 'smartphones android'
"""

CATEGORY_NAME_MATCH_SQL = """
SELECT category_id, category_name, parent_id FROM categories
WHERE lower(strip_accents(trim(category_name, ' ' || chr(9) || chr(10) || chr(13)))) = 'smartphones android'
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""WITH {_WALK_SQL},
sales AS (
  SELECT DISTINCT sale_id, post_id, quantity, unit_price, sale_date FROM purchases
  WHERE lower(trim(sale_status)) = 'completed' AND sale_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 99999999.99),
lp AS (SELECT post_id, arg_max(product_id, updated_at) AS product_id FROM posts GROUP BY post_id),
sc AS (SELECT s.*, p.category_id FROM sales s JOIN lp USING (post_id) JOIN products p ON p.product_id = lp.product_id)
SELECT w.ancestor AS category_id, year(sale_date) AS yr, month(sale_date) AS mes, count(*) AS n_sales,
       sum(quantity * unit_price) AS total_sales
FROM sc JOIN walk w ON w.node = sc.category_id GROUP BY 1, 2, 3
"""

TOP_SELLERS_CATEGORY_SUBTREE_SQL = f"""WITH {_WALK_SQL},
sub AS (SELECT DISTINCT w.node AS category_id FROM walk w JOIN categories r ON r.category_id = w.ancestor
        WHERE lower(strip_accents(trim(r.category_name))) = 'smartphones android'),
sales AS (
  SELECT DISTINCT sale_id, post_id, quantity, unit_price, sale_date FROM purchases
  WHERE lower(trim(sale_status)) = 'completed' AND sale_date >= DATE '2020-01-01' AND sale_date < DATE '2021-01-01'
    AND quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 99999999.99),
lp AS (SELECT post_id, arg_max(seller_id, updated_at) AS seller_id, arg_max(product_id, updated_at) AS product_id
       FROM posts GROUP BY post_id),
agg AS (SELECT month(s.sale_date) AS mes, lp.seller_id, sum(s.quantity * s.unit_price) AS total
        FROM sales s JOIN lp USING (post_id) JOIN products p ON p.product_id = lp.product_id
        JOIN sub ON sub.category_id = p.category_id GROUP BY 1, 2)
SELECT mes, posicao, vendedor_id, total_vendido FROM (
  SELECT mes, row_number() OVER (PARTITION BY mes ORDER BY total DESC, seller_id) AS posicao,
         seller_id AS vendedor_id, total AS total_vendido FROM agg) WHERE posicao <= 5
"""

CATEGORY_CYCLES_SQL = f"""WITH {_WALK_SQL}
SELECT w.node AS category_id, list_min(w.met) AS cycle_id, CAST(len(w.met) AS INTEGER) AS cycle_length
FROM walk w JOIN categories c ON c.category_id = w.ancestor WHERE c.parent_id = w.node
"""
