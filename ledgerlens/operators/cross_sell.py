"""Cross-sell analytics over product holdings: co-holding matrix, white space and product
penetration.

Customers are first collapsed into *baskets*: each customer's sorted set of held product
codes (bounded by the product catalogue). Customers with equal baskets are counted together,
and product pairs are generated per distinct basket with its count, never per customer, so
the pair step's work grows with the number of distinct baskets rather than with customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.labels import HIGH_RISK


def known_holdings(holdings: DataFrame, customers: DataFrame) -> DataFrame:
    """Holdings whose customer is in the customer master."""
    return holdings.join(customers.select("customer_id"), "customer_id", "left_semi")


def pair_counts(holdings: DataFrame) -> DataFrame:
    """(row_product, col_product, both_holders) for every co-held ordered pair, diagonal
    included."""
    baskets = (holdings.groupBy("customer_id")
               .agg(F.sort_array(F.collect_set("product_code")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("holders")))
    pairs = (baskets.select(F.explode("basket").alias("row_product"), "basket", "holders")
             .select("row_product", F.explode("basket").alias("col_product"), "holders"))
    return pairs.groupBy("row_product", "col_product").agg(F.sum("holders").alias("both_holders"))


def cross_sell_matrix(holdings: DataFrame) -> DataFrame:
    """Holders of both products and their share of the row product's holders."""
    pairs = pair_counts(holdings)
    diagonal = (pairs.filter(F.col("row_product") == F.col("col_product"))
                .select("row_product", F.col("both_holders").alias("row_holders")))
    return (pairs.join(diagonal, "row_product")
            .select("row_product", "col_product", "both_holders", "row_holders",
                    (F.col("both_holders") / F.col("row_holders")).alias("share")))


def cross_sell_white_space(holdings: DataFrame) -> DataFrame:
    """For every ordered pair of different held products: row holders lacking the column
    product. The product list (bounded by the catalogue) is one array crossed with itself
    by two explodes."""
    pairs = pair_counts(holdings)
    diagonal = (pairs.filter(F.col("row_product") == F.col("col_product"))
                .select(F.col("row_product").alias("product_code"),
                        F.col("both_holders").alias("row_holders")))
    codes = diagonal.agg(F.collect_list("product_code").alias("codes"))
    grid = (codes.select(F.explode("codes").alias("row_product"), "codes")
            .select("row_product", F.explode("codes").alias("col_product"))
            .filter(F.col("row_product") != F.col("col_product")))
    rows = diagonal.withColumnRenamed("product_code", "row_product")
    return (grid.join(rows, "row_product")
            .join(pairs, ["row_product", "col_product"], "left")
            .select("row_product", "col_product", "row_holders",
                    (F.col("row_holders") - F.coalesce("both_holders", F.lit(0))).alias("lacking"))
            .withColumn("lacking_share", F.col("lacking") / F.col("row_holders")))


def product_holders(holdings: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Holders of each product and its penetration of the customer base."""
    per_product = holdings.groupBy("product_code").agg(
        F.countDistinct("customer_id").alias("holders"))
    base = customers.count()
    catalogue = products.select("product_code", "product_group", "product_name")
    penetration = F.col("holders") / F.lit(base) if base else F.lit(None).cast("double")
    return (per_product.join(catalogue, "product_code", "left")
            .select("product_code", "product_group", "product_name", "holders",
                    penetration.alias("penetration")))


def next_best_products(holdings: DataFrame, risk_flags: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` products for each customer, by how often their holders also hold one of the
    customer's products. ``because_of`` is the held product with the strongest tie. High-risk
    customers are offered no loans.

    ``holdings`` and ``risk_flags`` are of known customers. Offers are ranked once per basket of held
    products and risk, of which there are far fewer than customers, and then joined to the customers.
    """
    baskets = holdings.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_code")).alias("basket"))
    high_risk = F.coalesce(F.col("risk_flag") == HIGH_RISK, F.lit(False))
    customers = baskets.join(risk_flags.select("customer_id", high_risk.alias("high_risk")), "customer_id")
    ties = cross_sell_matrix(holdings).select(F.col("row_product").alias("held"), F.col("col_product").alias("product_code"), "share")
    catalogue = products.groupBy("product_code").agg(F.max(F.col("book") == "LOAN").alias("is_loan"))
    offers = (customers.select("basket", "high_risk").distinct().withColumn("held", F.explode("basket"))
              .join(ties, "held").join(catalogue, "product_code")
              .where(~F.array_contains("basket", F.col("product_code")) & ~(F.col("high_risk") & F.coalesce("is_loan", F.lit(False))))
              .groupBy("basket", "high_risk", "product_code").agg(F.min(F.struct((-F.col("share")).alias("weakness"), "held")).alias("best"))
              .select("basket", "high_risk", "product_code", F.col("best.held").alias("because_of"), (-F.col("best.weakness")).alias("strength")))
    order = Window.partitionBy("basket", "high_risk").orderBy(F.desc("strength"), "product_code")
    ranked = offers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return customers.join(ranked, ["basket", "high_risk"]).select("customer_id", "rank", "product_code", "because_of", "strength")
