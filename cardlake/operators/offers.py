"""Card products that customers could be offered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The monthly income from which each range starts.
INCOME_FROM = {"BELOW_1K": 0, "1K_3K": 1000, "3K_5K": 3000, "5K_10K": 5000, "10K_20K": 10000, "ABOVE_20K": 20000}


def product_offers(customers: DataFrame, card_types: DataFrame, cards: DataFrame) -> DataFrame:
    """Active products whose minimum income and score an approved, active customer meets, without those already held.

    Products are listed once per income range that they accept and joined on it. A customer without a
    readable range or a score only gets products that ask for none.
    """
    ranges = F.array(*[F.struct(F.lit(name).alias("band"), F.lit(low).alias("low")) for name, low in INCOME_FROM.items()], F.struct(F.lit("").alias("band"), F.lit(None).cast("int").alias("low")))
    products = (card_types.filter(F.col("is_active")).select("card_type_id", "type_name", "product_class", "annual_fee", "minimum_income", "minimum_credit_score", F.explode(ranges).alias("r"))
                .filter(F.col("minimum_income").isNull() | (F.col("r.low") >= F.col("minimum_income"))).withColumn("band", F.col("r.band")))
    people = (customers.filter((F.col("kyc_status") == "APPROVED") & (F.col("status") == "ACTIVE"))
              .select("customer_id", "credit_score", F.when(F.col("income_range").isin(*INCOME_FROM), F.col("income_range")).otherwise("").alias("band")))
    fits = people.join(products, "band").filter(F.col("minimum_credit_score").isNull() | (F.col("credit_score") >= F.col("minimum_credit_score")))
    return (fits.join(cards.select("customer_id", "card_type_id").distinct(), ["customer_id", "card_type_id"], "left_anti")
            .select("customer_id", "card_type_id", "type_name", "product_class", "annual_fee"))
