"""Scores of customers and classes of products, and what sells together.

Ranks and running totals over all customers or products come from
``totals_before``, which sorts many parts side by side, so no task holds all of
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.functions.columns import as_of_midnight
from martwright.functions.text import WHITE_SPACE
from martwright.operators.star import LandedSales, Mart
from martwright.session import checkpoint_root

#: Parts that ``totals_before`` cuts a table into, by value.
PARTS = 100
#: The account that stands for customers without one.
WALK_IN = "cu-walkin"


def totals_before(rows: DataFrame, value: str, order: list[Column], sums: list[str], descending: bool = False) -> DataFrame:
    """Add ``<name>_before``, the sum over all rows that come first, and ``<name>_total`` for each of ``sums``.

    ``order`` sorts the whole table and starts with the number ``value``.  Rows
    are dealt by quantiles of that value; the sums of the parts, a row each,
    carry over from one part to the next.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    cuts = rows.agg(F.percentile_approx(value, [i / PARTS for i in range(1, PARTS)], 10_000)).first()[0] or []
    part = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda c: c <= F.col(value)))
    dealt = rows.withColumn("_part", -part if descending else part)
    earlier, every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    parts = dealt.groupBy("_part").agg(*[F.sum(c).alias(c) for c in sums])
    parts = parts.select("_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in sums], *[F.sum(c).over(every).alias(f"{c}_total") for c in sums])
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = {f"{c}_before": F.col(f"_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0)) for c in sums}
    return dealt.join(F.broadcast(parts), "_part").withColumns(before).drop("_part", *[f"_{c}" for c in sums])


def _cents(revenue: str) -> Column:
    return F.round(F.col(revenue) * 100).cast("bigint")


def customer_rfm_scores(mart: Mart | LandedSales, as_of: str) -> DataFrame:
    """Recency, frequency and revenue scores from 1 to 5 for every customer.

    A score is one more than the number of fifths of all customers with a
    smaller value, so equal values score the same.  Sales dated on or after
    ``as_of`` do not count.
    """
    checkpoint_root(mart.fact.sparkSession)
    known = mart.sales("customer").where(F.col("date") < as_of_midnight(as_of))
    customers = known.groupBy("customer_id").agg(F.to_date(F.max("date")).alias("last_purchase_date"), F.count(F.lit(1)).alias("orders"), F.sum("revenue_usd").alias("revenue"))
    customers = customers.withColumns({"_recency": F.unix_date("last_purchase_date").cast("bigint"), "_frequency": F.col("orders"), "_revenue": _cents("revenue")}).checkpoint()
    for name in ("recency", "frequency", "revenue"):
        # Many customers share a value, so values are ranked and not customers.
        values = totals_before(customers.groupBy(f"_{name}").agg(F.count(F.lit(1)).alias("n")), f"_{name}", [F.col(f"_{name}")], ["n"])
        score = (1 + F.floor(5 * F.col("n_before") / F.col("n_total"))).cast("int")
        customers = customers.join(values.select(f"_{name}", score.alias(f"{name}_score")), f"_{name}")
    return customers.select("customer_id", "last_purchase_date", "orders", "revenue", "recency_score", "frequency_score", "revenue_score")


def product_abc_classes(mart: Mart | LandedSales) -> DataFrame:
    """Products by revenue: those that carry the first 80% are class A, up to 95% B, the rest C."""
    products = mart.sales("product").groupBy("product_sku").agg(F.sum("revenue_usd").alias("revenue"))
    products = products.withColumns({"_cents": _cents("revenue"), "_one": F.lit(1).cast("bigint")})
    ranked = totals_before(products, "_cents", [F.desc("_cents"), F.col("product_sku")], ["revenue", "_one"], descending=True)
    before = F.col("revenue_before") / F.col("revenue_total") * 100
    return ranked.select(
        "product_sku",
        "revenue",
        (F.col("_one_before") + 1).alias("rank"),
        ((F.col("revenue_before") + F.col("revenue")) / F.col("revenue_total") * 100).alias("cumulative_pct"),
        F.when(before < 80, "A").when(before < 95, "B").otherwise("C").alias("abc_class"),
    )


def cross_sell_products(mart: Mart | LandedSales, k: int = 5) -> DataFrame:
    """For each product the ``k`` others that most of its buyers also bought.

    Blank ids and the walk-in account are no single buyer.  Each pair of a
    buyer's products is counted once, and added up before the shuffle; the join
    by buyer leaves it to adaptive execution to split one with very many products.
    """
    checkpoint_root(mart.fact.sparkSession)
    buyer = F.lower(F.btrim("customer_id", F.lit(WHITE_SPACE)))
    bought = mart.sales("customer", "product").where((buyer != "") & (buyer != WALK_IN)).select("customer_id", "product_sku").distinct().checkpoint()
    buyers = bought.groupBy("product_sku").agg(F.count(F.lit(1)).alias("buyers"))
    n_buyers = bought.agg(F.count_distinct("customer_id")).first()[0]
    other = bought.withColumnRenamed("product_sku", "suggested_sku")
    pairs = bought.join(other, "customer_id").where("product_sku < suggested_sku").groupBy("product_sku", "suggested_sku").agg(F.count(F.lit(1)).alias("common_buyers"))
    swapped = F.struct(F.col("suggested_sku").alias("product_sku"), F.col("product_sku").alias("suggested_sku"))
    pairs = pairs.select("common_buyers", F.explode(F.array(F.struct("product_sku", "suggested_sku"), swapped)).alias("of")).select("of.*", "common_buyers")
    pairs = pairs.join(buyers.select(F.col("product_sku").alias("suggested_sku"), F.col("buyers").alias("_suggested")), "suggested_sku")
    best = Window.partitionBy("product_sku").orderBy(F.desc("common_buyers"), "_suggested", "suggested_sku")
    top = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(buyers, "product_sku")
    confidence = F.col("common_buyers") / F.col("buyers")
    return top.select("product_sku", "rank", "suggested_sku", "common_buyers", confidence.alias("confidence"), (confidence / (F.col("_suggested") / F.lit(n_buyers))).alias("lift"))
