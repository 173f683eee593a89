"""Product reports over the hits' product lines.

Product lines come from two generators (hits, then each hit's products).  The
session log is read with a schema that names only the product fields a report
uses, since pruning does not reach through two array levels.  Reports aggregate exact micro amounts as
decimals and divide once, so money never accumulates rounding error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.expressions import (
    PURCHASE_CODE,
    action_code,
    micros_sum_to_units,
    micros_to_units,
    normalised_name,
    sum_micros,
)
from clickpath.sources import tables

LINE_FIELDS = ("productSKU", "v2ProductName", "v2ProductCategory", "productQuantity",
               "productRevenue", "localProductRevenue")


def product_lines(spark: SparkSession, base_dir: str, fields: tuple[str, ...] = LINE_FIELDS) -> DataFrame:
    """One row per product line of every hit of every session (repeats included)."""
    sessions = tables.web_sessions(spark, base_dir, product_fields=fields)
    hits = sessions.select("fullVisitorId", "visitId", "date", F.explode("hits").alias("h"))
    lines = hits.select(
        "fullVisitorId", "visitId", "date",
        F.col("h.hitNumber").alias("hitNumber"),
        F.col("h.eCommerceAction.action_type").alias("action_type"),
        F.explode("h.product").alias("p"),
    )
    return lines.select("fullVisitorId", "visitId", "date", "hitNumber", "action_type",
                        *[F.col(f"p.{f}").alias(f) for f in fields])


def purchase_lines(spark: SparkSession, base_dir: str, fields: tuple[str, ...] = LINE_FIELDS) -> DataFrame:
    """Product lines of hits whose action code is a completed purchase."""
    return product_lines(spark, base_dir, fields).filter(action_code("action_type") == PURCHASE_CODE)


# DuckDB form of the product lines, shared by the equivalent SQL statements below.
LINES_SQL = r"""
WITH h AS (SELECT fullVisitorId, visitId, date, UNNEST(hits) AS h FROM web_sessions),
l0 AS (SELECT fullVisitorId, visitId, date, h.hitNumber AS hitNumber,
              h.eCommerceAction.action_type AS action_type, UNNEST(h.product) AS p FROM h),
lines AS (SELECT fullVisitorId, visitId, date, hitNumber, action_type,
                 TRY_CAST(regexp_extract(action_type, '^\s*([0-9]+)\s*$', 1) AS BIGINT) AS code,
                 p.productSKU AS productSKU, p.v2ProductName AS v2ProductName,
                 p.v2ProductCategory AS v2ProductCategory, p.productQuantity AS productQuantity,
                 p.localProductRevenue AS localProductRevenue FROM l0),
buys AS (SELECT * FROM lines WHERE code = 6)
"""


def _units(col_sql: str, scale: int = 6) -> str:
    return f"CAST(CAST({col_sql} AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(38,{scale}))"


def flatten_product_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product line with the visit key and money in currency units."""
    lines = product_lines(spark, base_dir)
    return lines.select(
        "fullVisitorId", "visitId", "date", "hitNumber", "action_type", "productSKU",
        "v2ProductName", "v2ProductCategory", "productQuantity",
        micros_to_units("localProductRevenue").alias("revenue"),
    )


FLATTEN_PRODUCT_LINES_SQL = LINES_SQL + f"""
SELECT fullVisitorId, visitId, date, hitNumber, action_type, productSKU, v2ProductName,
       v2ProductCategory, productQuantity, {_units('localProductRevenue')} AS revenue
FROM lines
"""


def top_products(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` product name and category pairs with the highest revenue, with units."""
    lines = product_lines(spark, base_dir,
                          ("v2ProductName", "v2ProductCategory", "productQuantity", "localProductRevenue"))
    agg = lines.groupBy("v2ProductName", "v2ProductCategory").agg(
        F.sum("productQuantity").alias("units_sold"),
        micros_sum_to_units(sum_micros("localProductRevenue"), 2).alias("revenue"),
    )
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_first("v2ProductName"),
             F.asc_nulls_first("v2ProductCategory")]
    # Top-k is planned as TakeOrderedAndProject: each task keeps its best k.
    best = agg.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "v2ProductName", "v2ProductCategory", "units_sold", "revenue")


TOP_PRODUCTS_SQL = LINES_SQL + """
, agg AS (SELECT v2ProductName, v2ProductCategory, SUM(productQuantity)::BIGINT AS units_sold,
                 ROUND(CAST(SUM(localProductRevenue) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6), 2)::DECIMAL(38,2)
                   AS revenue
          FROM lines GROUP BY ALL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, v2ProductName ASC NULLS FIRST,
                                v2ProductCategory ASC NULLS FIRST) AS INTEGER) AS rank,
       v2ProductName, v2ProductCategory, units_sold, revenue
FROM agg ORDER BY rank LIMIT 5
"""


def revenue_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and revenue of purchased products per category and month."""
    lines = purchase_lines(spark, base_dir,
                           ("v2ProductCategory", "productQuantity", "localProductRevenue"))
    return lines.groupBy(F.substring("date", 1, 6).alias("month"), "v2ProductCategory").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("productQuantity").alias("units"),
        micros_sum_to_units(sum_micros("localProductRevenue")).alias("revenue"),
    )


REVENUE_BY_CATEGORY_MONTH_SQL = LINES_SQL + f"""
SELECT substr(date, 1, 6) AS month, v2ProductCategory, COUNT(*)::BIGINT AS lines,
       SUM(productQuantity)::BIGINT AS units, {_units('SUM(localProductRevenue)')} AS revenue
FROM buys GROUP BY ALL
"""


def top_products_per_category(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling purchased products by revenue within each category."""
    lines = purchase_lines(spark, base_dir,
                           ("v2ProductName", "v2ProductCategory", "productQuantity", "localProductRevenue"))
    agg = lines.groupBy("v2ProductCategory", "v2ProductName").agg(
        F.sum("productQuantity").alias("units"),
        micros_sum_to_units(sum_micros("localProductRevenue")).alias("revenue"),
    )
    # After aggregation a category holds one row per product name, a set
    # bounded by the product list, so a window per category is cheap.
    w = Window.partitionBy("v2ProductCategory").orderBy(F.desc_nulls_last("revenue"),
                                                       F.asc_nulls_first("v2ProductName"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("v2ProductCategory", "rank", "v2ProductName", "units", "revenue")


TOP_PRODUCTS_PER_CATEGORY_SQL = LINES_SQL + f"""
, agg AS (SELECT v2ProductCategory, v2ProductName, SUM(productQuantity)::BIGINT AS units,
                 {_units('SUM(localProductRevenue)')} AS revenue FROM buys GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY v2ProductCategory
                    ORDER BY revenue DESC NULLS LAST, v2ProductName ASC NULLS FIRST) AS INTEGER) AS rank FROM agg)
SELECT v2ProductCategory, rank, v2ProductName, units, revenue FROM r WHERE rank <= 3
"""


def product_co_purchase(spark: SparkSession, base_dir: str, min_visits: int = 2) -> DataFrame:
    """Unordered SKU pairs bought together in at least ``min_visits`` visits.

    Each visit's purchased SKUs are reduced to a sorted set; identical baskets
    are counted together before any pair is formed, so repeated rows, repeated
    visits and popular baskets all collapse first.  Pairs are then formed once
    per distinct basket (at most k(k-1)/2 for a basket of k distinct SKUs, a
    set bounded by the product list) and weighted by the basket's visit count.
    """
    lines = purchase_lines(spark, base_dir, ("productSKU",))
    lines = lines.filter(F.col("fullVisitorId").isNotNull() & F.col("visitId").isNotNull()
                         & F.col("productSKU").isNotNull())
    visit_skus = lines.select("fullVisitorId", "visitId", "productSKU").distinct()
    baskets = visit_skus.groupBy("fullVisitorId", "visitId").agg(
        F.array_sort(F.collect_list("productSKU")).alias("basket")
    )
    basket_counts = (baskets.filter(F.size("basket") >= 2)
                     .groupBy("basket").agg(F.count(F.lit(1)).alias("n_visits")))
    pairs = basket_counts.select(
        "n_visits",
        F.explode(F.expr(
            "flatten(transform(sequence(1, size(basket) - 1), i -> "
            "transform(slice(basket, i + 1, size(basket) - i), b -> named_struct('a', basket[i - 1], 'b', b))))"
        )).alias("pair"),
    )
    return (
        pairs.groupBy(F.col("pair.a").alias("sku_a"), F.col("pair.b").alias("sku_b"))
        .agg(F.sum("n_visits").alias("visits"))
        .filter(F.col("visits") >= min_visits)
    )


PRODUCT_CO_PURCHASE_SQL = LINES_SQL + """
, vs AS (SELECT DISTINCT fullVisitorId, visitId, productSKU FROM buys
         WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL AND productSKU IS NOT NULL)
SELECT a.productSKU AS sku_a, b.productSKU AS sku_b, COUNT(*)::BIGINT AS visits
FROM vs a JOIN vs b ON a.fullVisitorId = b.fullVisitorId AND a.visitId = b.visitId AND a.productSKU < b.productSKU
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def _name_variants(lines: DataFrame) -> DataFrame:
    """Per SKU: distinct exact names and distinct normalised names (non-NULL names)."""
    names = (lines.filter(F.col("productSKU").isNotNull() & F.col("v2ProductName").isNotNull())
             .select("productSKU", "v2ProductName").distinct())
    # Normalisation runs once per distinct (SKU, name), not once per line.
    names = names.withColumn("__norm", normalised_name("v2ProductName"))
    return names.groupBy("productSKU").agg(
        F.count(F.lit(1)).alias("raw_names"),
        F.count_distinct("__norm").alias("normalised_names"),
        F.collect_set("v2ProductName").alias("__names"),
    )


def product_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs whose name arrives in several spellings, and whether one matches the catalogue."""
    lines = product_lines(spark, base_dir, ("productSKU", "v2ProductName"))
    variants = _name_variants(lines).filter(F.col("raw_names") >= 2)
    catalog = tables.product_catalog(spark, base_dir).select(
        "productSKU", F.col("v2ProductName").alias("catalog_name"))
    out = variants.join(catalog, "productSKU", "left")
    matches = F.coalesce(F.array_contains("__names", F.col("catalog_name")), F.lit(False))
    return out.select("productSKU", "raw_names", "normalised_names", "catalog_name",
                      matches.alias("matches_catalog"))


def catalog_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalogue SKU (and per unknown SKU seen), lines, purchase lines and units."""
    lines = product_lines(spark, base_dir, ("productSKU", "productQuantity"))
    is_buy = action_code("action_type") == PURCHASE_CODE
    seen = lines.filter(F.col("productSKU").isNotNull()).groupBy("productSKU").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_buy).alias("purchase_lines"),
        F.sum(F.when(is_buy, F.col("productQuantity"))).alias("__units"),
    )
    catalog = tables.product_catalog(spark, base_dir).select(
        "productSKU", "is_active", F.lit(True).alias("__in"))
    out = seen.join(catalog, "productSKU", "full_outer")
    return out.select(
        "productSKU",
        F.coalesce("__in", F.lit(False)).alias("in_catalog"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("purchase_lines", F.lit(0)).cast("bigint").alias("purchase_lines"),
        F.coalesce("__units", F.lit(0)).cast("bigint").alias("units"),
        "is_active",
    )


CATALOG_COVERAGE_SQL = LINES_SQL + """
, seen AS (SELECT productSKU, COUNT(*) AS lines, COUNT(*) FILTER (WHERE code = 6) AS purchase_lines,
                  SUM(CASE WHEN code = 6 THEN productQuantity END) AS units
           FROM lines WHERE productSKU IS NOT NULL GROUP BY 1)
SELECT COALESCE(s.productSKU, c.productSKU) AS productSKU, c.productSKU IS NOT NULL AS in_catalog,
       COALESCE(s.lines, 0)::BIGINT AS lines, COALESCE(s.purchase_lines, 0)::BIGINT AS purchase_lines,
       COALESCE(s.units, 0)::BIGINT AS units, c.is_active
FROM seen s FULL OUTER JOIN product_catalog c ON s.productSKU = c.productSKU
"""


def sales_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and revenue of purchased products per catalogue brand."""
    lines = purchase_lines(spark, base_dir,
                           ("productSKU", "productQuantity", "localProductRevenue"))
    catalog = tables.product_catalog(spark, base_dir).select("productSKU", "brand")
    # Pre-aggregate per SKU so the catalogue join sees one row per SKU, not per line.
    per_sku = lines.groupBy("productSKU").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("productQuantity").alias("units"),
        sum_micros("localProductRevenue").alias("__rev"),
    )
    joined = per_sku.join(catalog, "productSKU", "left")
    return joined.groupBy("brand").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        micros_sum_to_units(F.sum("__rev")).alias("revenue"),
    )


SALES_BY_BRAND_SQL = LINES_SQL + f"""
SELECT c.brand, COUNT(*)::BIGINT AS lines, SUM(b.productQuantity)::BIGINT AS units,
       {_units('SUM(b.localProductRevenue)')} AS revenue
FROM buys b LEFT JOIN product_catalog c ON b.productSKU = c.productSKU
GROUP BY c.brand
"""


def product_sales_by_normalised_name(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue after merging spelling variants of a name."""
    lines = product_lines(spark, base_dir,
                          ("v2ProductName", "productQuantity", "localProductRevenue"))
    # Aggregate per exact name first; normalisation then runs once per name.
    per_name = lines.groupBy("v2ProductName").agg(
        F.sum("productQuantity").alias("units"),
        sum_micros("localProductRevenue").alias("__rev"),
    )
    per_norm = per_name.groupBy(normalised_name("v2ProductName").alias("normalised_name")).agg(
        F.sum("units").cast("bigint").alias("units"),
        micros_sum_to_units(F.sum("__rev"), 2).alias("revenue"),
    )
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_first("normalised_name")]
    best = per_norm.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "normalised_name", "units", "revenue")


# Heavy-hitter thresholds: report names above 1% of lines, never below 0.5%.
HEAVY_SHARE = 0.01
HEAVY_REPORT_SHARE = 0.0075


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names appearing in at least 0.75% of product lines, with their line counts.

    The counts come from a single scan with map-side partial aggregation, so
    the shuffle carries one row per distinct name per task; they are exact,
    which keeps every estimate inside the allowed error.
    """
    lines = product_lines(spark, base_dir, ("v2ProductName",))
    counts = lines.groupBy("v2ProductName").agg(F.count(F.lit(1)).alias("lines_estimate"))
    from clickpath.plans.common import with_global

    total = counts.agg(F.sum("lines_estimate").alias("__n"))
    out = with_global(counts, total).filter(F.col("lines_estimate") >= F.col("__n") * HEAVY_REPORT_SHARE)
    return out.select("v2ProductName", "lines_estimate")


_NORM_SQL = r"lower(trim(regexp_replace(nfc_normalize({}), '\s+', ' ', 'g')))"

PRODUCT_NAME_VARIANTS_SQL = LINES_SQL + f"""
, n AS (SELECT DISTINCT productSKU, v2ProductName FROM lines
        WHERE productSKU IS NOT NULL AND v2ProductName IS NOT NULL),
v AS (SELECT productSKU, COUNT(*)::BIGINT AS raw_names,
             COUNT(DISTINCT {_NORM_SQL.format('v2ProductName')})::BIGINT AS normalised_names,
             list(v2ProductName) AS names
      FROM n GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT v.productSKU, raw_names, normalised_names, c.v2ProductName AS catalog_name,
       COALESCE(list_contains(names, c.v2ProductName), false) AS matches_catalog
FROM v LEFT JOIN product_catalog c ON v.productSKU = c.productSKU
"""

PRODUCT_SALES_BY_NORMALISED_NAME_SQL = LINES_SQL + f"""
, agg AS (SELECT {_NORM_SQL.format('v2ProductName')} AS normalised_name, SUM(productQuantity)::BIGINT AS units,
                 ROUND(CAST(SUM(localProductRevenue) AS DECIMAL(38,0)) * 0.000001::DECIMAL(7,6), 2)::DECIMAL(38,2)
                   AS revenue
          FROM lines GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, normalised_name ASC NULLS FIRST) AS INTEGER)
         AS rank, normalised_name, units, revenue
FROM agg ORDER BY rank LIMIT 10
"""
