"""The print file for new physical cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.columns import first_failure

PRINT_DPI = 300


def card_print_file(cards: DataFrame, designs: DataFrame, templates: DataFrame, assets: DataFrame) -> DataFrame:
    """What to print on each physical card that awaits activation, or the first reason why it must wait.

    A card with several current designs is printed with the latest, ties going to the greatest design_id.
    """
    design = F.struct("design_id", "template_id", "custom_name_text", "custom_color", "approval_status")
    current = designs.filter("is_current").groupBy("card_id").agg(F.max_by(design, F.struct("assigned_at", "design_id")).alias("d")).select("card_id", "d.*")
    not_ready = ~F.col("is_print_ready") | (F.col("dpi") < PRINT_DPI)
    artwork = assets.groupBy("template_id").agg(F.max(not_ready).alias("not_ready"), F.sort_array(F.collect_list(F.struct("z_order", "asset_id"))).alias("artwork"))
    new = (cards.filter((F.col("status") == "PENDING_ACTIVATION") & F.col("card_format").isin("PHYSICAL", "BOTH")).select("card_id", "card_holder_name")
           .join(current, "card_id", "left").join(artwork, "template_id", "left").join(templates.select("template_id", "primary_color"), "template_id", "left"))
    outcome = F.coalesce(first_failure([(F.col("design_id").isNull(), "NO_DESIGN"), (~F.col("approval_status").eqNullSafe("APPROVED"), "NOT_APPROVED"),
                                        (F.col("artwork").isNull(), "NO_ARTWORK"), (F.col("not_ready"), "ARTWORK_NOT_READY")]), F.lit("READY"))
    return new.select("card_id", outcome.alias("outcome"), "design_id", F.coalesce("custom_name_text", "card_holder_name").alias("printed_name"),
                      F.coalesce("custom_color", "primary_color").alias("accent_color"), F.when(outcome == "READY", F.col("artwork.asset_id")).alias("layers"))
