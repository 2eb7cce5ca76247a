"""Raw material, net-available positions, shortage alerts and the pack (production) plan.

Finished items are packed from raw product one day before they ship. Every step is keyed
by raw item × site (× date) or by site × commodity × pack date; the raw pool of a
commodity at a site is a grouped aggregate joined back to the runs it feeds.

A pack run covers a shortage gap rounded up to whole cases. Raw pounds per finished case and
pounds per raw case come from the item's pack yield. Where that is missing, a finished case takes its
pack weight divided by ``PACK_YIELD``, and a raw case holds the pack weight (``DEFAULT_CASE_LBS``
without one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.aggregates import exact_sum
from cratewise.functions.rounding import round_half_up as rj
from cratewise.functions.rules import alert_severity
from cratewise.functions.text import clean_text, date_from_key, date_key
from cratewise.operators.star import StarSchema, resolve_raw_sku

PACK_YIELD = 0.9
DEFAULT_CASE_LBS = 25.0
PROJECTION_DAYS = 7
POSITION_KEY = ["SKUCode", "LocationCode", "Date"]


def _coded(fact: DataFrame, star: StarSchema, sku: str = "SKUKey", loc: str = "LocationKey") -> DataFrame:
    """Replace surrogate keys by item and site codes; unmatched keys drop out."""
    return (fact.join(star.dim_product.select(F.col("SKUKey").alias(sku), "SKUCode"), sku)
            .join(star.dim_location.select(F.col("LocationKey").alias(loc), "LocationCode"), loc))


def production_remaining(orders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Remaining pack quantity per raw item, site and ending date (null or negative count 0).

    Orders without a date are kept: they still commit raw material.
    """
    clean = orders.select(clean_text("item_no").alias("SKUCode"), clean_text("location_code").alias("LocationCode"),
                          F.col("ending_date").alias("Date"),
                          F.greatest(F.coalesce(F.col("remaining_qty"), F.lit(0.0)), F.lit(0.0)).alias("Packed"))
    return resolve_raw_sku(clean.filter(F.col("SKUCode").isNotNull()), aliases)


def net_available_position(star: StarSchema, production: DataFrame) -> DataFrame:
    """On hand + inbound + packed + transfers in − transfers out − demand per item, site and date.

    ``production`` holds resolved ``SKUCode, LocationCode, Date, Packed`` rows.
    """
    zero = F.lit(0.0)
    inv = (_coded(star.fact_inventory, star)
           .select("SKUCode", "LocationCode", date_from_key("DateKey").alias("Date"),
                   F.col("InventoryOnHand").alias("v"), F.lit("InventoryOnHand").alias("k")))
    pending = F.col("ExpectedQty") - F.coalesce(F.col("ReceivedQty"), zero)
    inbound = (_coded(star.fact_inbound.filter(pending > 0), star)
               .select("SKUCode", "LocationCode", date_from_key("DeliveryDateKey").alias("Date"),
                       pending.alias("v"), F.lit("Inbound").alias("k")))
    packed = production.select("SKUCode", "LocationCode", "Date", F.col("Packed").alias("v"),
                               F.lit("Packed").alias("k"))
    t_in = (_coded(star.fact_transfers, star, loc="DestLocationKey")
            .select("SKUCode", "LocationCode", date_from_key("ShipDateKey").alias("Date"),
                    F.col("TransferQty").alias("v"), F.lit("TransfersIn").alias("k")))
    t_out = (_coded(star.fact_transfers, star, loc="OriginLocationKey")
             .select("SKUCode", "LocationCode", date_from_key("ShipDateKey").alias("Date"),
                     F.col("TransferQty").alias("v"), F.lit("TransfersOut").alias("k")))
    demand = (_coded(star.fact_demand, star)
              .select("SKUCode", "LocationCode", date_from_key("ShipDateKey").alias("Date"),
                      F.col("OutstandingQty").alias("v"), F.lit("Demand").alias("k")))
    flows = inv.unionByName(inbound).unionByName(packed).unionByName(t_in).unionByName(t_out).unionByName(demand)
    parts = ["InventoryOnHand", "Inbound", "Packed", "TransfersIn", "TransfersOut", "Demand"]
    agg = (flows.filter(F.col("Date").isNotNull()).groupBy(*POSITION_KEY)
           .agg(*[F.coalesce(exact_sum(F.when(F.col("k") == p, F.col("v"))), zero).alias(p) for p in parts]))
    net = (F.col("InventoryOnHand") + F.col("Inbound") + F.col("Packed") + F.col("TransfersIn")
           - F.col("TransfersOut") - F.col("Demand"))
    return agg.withColumn("NetAvailable", net)


def raw_material_position(star: StarSchema, production: DataFrame) -> DataFrame:
    """Raw on hand (latest snapshot) + expected inbound − committed to packing, per item and site."""
    inv = _coded(star.fact_inventory, star)
    latest = inv.groupBy("SKUCode", "LocationCode").agg(F.max("DateKey").alias("_last"))
    on_hand = (inv.join(latest, ["SKUCode", "LocationCode"]).filter(F.col("DateKey") == F.col("_last"))
               .groupBy("SKUCode", "LocationCode").agg(exact_sum("InventoryOnHand").alias("OnHand")))
    pending = F.col("ExpectedQty") - F.coalesce(F.col("ReceivedQty"), F.lit(0.0))
    expected = (_coded(star.fact_inbound.filter(pending > 0), star)
                .groupBy("SKUCode", "LocationCode").agg(exact_sum(pending).alias("ExpectedIn")))
    committed = production.groupBy("SKUCode", "LocationCode").agg(exact_sum("Packed").alias("Committed"))
    both = on_hand.join(expected, ["SKUCode", "LocationCode"], "full").join(committed, ["SKUCode", "LocationCode"], "full")
    zero = F.lit(0.0)
    cols = [F.coalesce(F.col(c), zero).alias(c) for c in ["OnHand", "ExpectedIn", "Committed"]]
    return (both.select("SKUCode", "LocationCode", *cols)
            .withColumn("Position", F.col("OnHand") + F.col("ExpectedIn") - F.col("Committed")))


def sku_shortage_alerts(positions: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Item × site × date positions below the commodity's safety stock, with gap and severity."""
    with_commodity = positions.join(products.select("SKUCode", "Commodity"), "SKUCode")
    joined = with_commodity.join(stock.select("LocationCode", "Commodity", "SafetyStock"), ["LocationCode", "Commodity"])
    short = joined.filter(F.col("NetAvailable") < F.col("SafetyStock"))
    gap = F.col("SafetyStock") - F.col("NetAvailable")
    return short.select("SKUCode", "LocationCode", "Date", "NetAvailable", "SafetyStock", gap.alias("Gap"),
                        alert_severity(gap, F.col("Demand")).alias("Severity"))


def run_id(item: str, site: str, date: str) -> F.Column:
    """A pack run is an item packed at a site on a date."""
    return F.concat_ws("-", F.col(item), F.col(site), date_key(date).cast("string"))


def pack_schedule(shortages: DataFrame, products: DataFrame, raw_position: DataFrame, yields: DataFrame) -> DataFrame:
    """Pack runs: each gap packed the day before it ships, prorated by the commodity's raw pool.

    A gap that lasts several days is packed once, so a run covers only what the gap exceeds all
    earlier ones of its item and site by. The raw pool is used up day by day.
    """
    earlier = Window.partitionBy("SKUCode", "LocationCode").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    shortages = (shortages.withColumn("_new", F.col("Gap") - F.coalesce(F.max("Gap").over(earlier), F.lit(0.0)))
                 .filter(F.col("_new") > 0))
    lbs = F.coalesce(F.col("PackWeight"), F.lit(DEFAULT_CASE_LBS))
    usable = lambda c: F.when(~F.isnan(c) & (F.col(c) > 0), F.col(c))
    prod = (products.join(yields.withColumnRenamed("item_no", "SKUCode"), "SKUCode", "left")
            .select("SKUCode", F.col("ProductDescription").alias("description"), F.col("Commodity").alias("commodity"),
                    F.coalesce(usable("raw_case_lbs"), lbs).alias("_case_lbs"),
                    F.coalesce(usable("raw_lbs_per_case"), lbs / F.lit(PACK_YIELD)).alias("_raw_lbs")))
    runs = (shortages.join(prod, "SKUCode")
            .select(F.col("SKUCode").alias("skuCode"), "description", "commodity",
                    F.col("LocationCode").alias("location"), F.col("Severity").alias("severity"),
                    F.date_sub("Date", 1).alias("packDate"), F.col("Date").alias("shipDate"),
                    F.ceil("_new").cast("bigint").alias("suggestedPackQty"), "_raw_lbs"))
    runs = runs.withColumn("rawLbsRequired", F.col("suggestedPackQty") * F.col("_raw_lbs"))
    pool = (raw_position.join(prod, "SKUCode")
            .groupBy(F.col("LocationCode").alias("location"), "commodity")
            .agg(exact_sum(F.greatest(F.col("Position"), F.lit(0.0)) * F.col("_case_lbs")).alias("availableLbs")))
    need = runs.groupBy("location", "commodity", "packDate").agg(exact_sum("rawLbsRequired").alias("_required"))
    before = (Window.partitionBy("location", "commodity").orderBy("packDate")
              .rowsBetween(Window.unboundedPreceding, -1))
    need = (need.withColumn("_used", F.coalesce(F.sum("_required").over(before), F.lit(0.0)))
            .join(pool, ["location", "commodity"], "left")
            .withColumn("availableLbs", F.greatest(F.coalesce(F.col("availableLbs"), F.lit(0.0)) - F.col("_used"), F.lit(0.0))))
    ratio = F.when(F.col("_required") > 0, F.least(F.col("availableLbs") / F.col("_required"), F.lit(1.0))) \
        .otherwise(F.lit(1.0))
    out = (runs.join(need, ["location", "commodity", "packDate"])
           .withColumn("fillRatio", ratio))
    return out.select(
        run_id("skuCode", "location", "packDate").alias("id"), "skuCode", "description", "commodity", "location", "severity", "packDate", "shipDate",
        "suggestedPackQty", F.floor(F.col("suggestedPackQty") * F.col("fillRatio")).cast("bigint").alias("feasiblePackQty"),
        "rawLbsRequired", "availableLbs",
        (F.col("fillRatio") < 1).alias("rawConstrained"), "fillRatio")


def stock_on_hand(star: StarSchema) -> DataFrame:
    """Inventory on hand per item, site and snapshot date."""
    return (_coded(star.fact_inventory, star).groupBy("SKUCode", "LocationCode", date_from_key("DateKey").alias("Date"))
            .agg(exact_sum("InventoryOnHand").alias("InventoryOnHand")))


def pack_projection(runs: DataFrame, positions: DataFrame, on_hand: DataFrame, days: int = PROJECTION_DAYS) -> DataFrame:
    """Running opening + inbound + packed − demand per pack run over ``days`` days from packing.

    A run opens with the latest stock counted on or before its pack day.
    """
    grid = runs.select("id", F.col("skuCode").alias("SKUCode"), F.col("location").alias("LocationCode"),
                       "packDate", "feasiblePackQty",
                       F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_d"))
    grid = grid.withColumn("Date", F.date_add("packDate", F.col("_d")))
    pos = positions.select(*POSITION_KEY, "InventoryOnHand", "Inbound", "Demand")
    joined = grid.join(pos, POSITION_KEY, "left")
    # stock counts and runs of an item in one sorted pass: a run takes the last count before it
    counts = on_hand.select("SKUCode", "LocationCode", "Date", F.lit(None).cast("string").alias("id"), "InventoryOnHand")
    starts = runs.select(F.col("skuCode").alias("SKUCode"), F.col("location").alias("LocationCode"), F.col("packDate").alias("Date"), "id",
                         F.lit(None).cast("double").alias("InventoryOnHand"))
    so_far = Window.partitionBy("SKUCode", "LocationCode").orderBy("Date", F.col("id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    opening = (counts.unionByName(starts).withColumn("_open", F.last("InventoryOnHand", ignorenulls=True).over(so_far))
               .filter(F.col("id").isNotNull()).select("id", "_open"))
    joined = joined.join(opening, "id", "left")
    pack = F.when(F.col("_d") == 0, F.col("feasiblePackQty")).otherwise(F.lit(0))
    flow = F.coalesce(F.col("Inbound"), F.lit(0.0)) + pack - F.coalesce(F.col("Demand"), F.lit(0.0))
    running = Window.partitionBy("id").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "id", F.col("Date").alias("date"), rj(F.coalesce(F.col("Demand"), F.lit(0.0))).cast("bigint").alias("forecast"),
        rj(F.coalesce(F.col("Inbound"), F.lit(0.0))).cast("bigint").alias("inbound"),
        rj(F.coalesce(F.col("_open"), F.lit(0.0)) + F.sum(flow).over(running)).cast("bigint").alias("projectedInventory"),
        pack.cast("bigint").alias("packQty"))


# Order of the pack queue by severity; anything else sorts last.
SEVERITY_ORDER = ["Critical", "High", "Medium", "On Track"]


def pack_queue(runs: DataFrame, approvals: DataFrame, severity: str | None = None) -> DataFrame:
    """Pack runs in severity order with raw shortfall; Critical, High and approved counts
    cover all runs whatever the severity filter. A run approved several times counts once."""
    rank = F.lit(len(SEVERITY_ORDER) + 1)
    for i, name in reversed(list(enumerate(SEVERITY_ORDER, start=1))):
        rank = F.when(F.col("severity") == name, F.lit(i)).otherwise(rank)
    approved = (approvals.select(run_id("item_no", "location_code", "pack_date").alias("id")).distinct()
                .withColumn("approved", F.lit(True)))
    base = (runs.join(approved, "id", "left")
            .withColumn("approved", F.coalesce(F.col("approved"), F.lit(False)))
            .withColumn("severityRank", rank)
            .withColumn("rawShortfallPct",
                        F.when(F.col("rawConstrained"), rj((F.lit(1.0) - F.col("fillRatio")) * 100))
                        .otherwise(F.lit(0)).cast("bigint")))
    counts = base.agg(F.count_if(F.col("severity") == "Critical").alias("criticalRuns"),
                      F.count_if(F.col("severity") == "High").alias("highRuns"),
                      F.count_if(F.col("approved")).alias("approvedRuns")).withColumn("_j", F.lit(1))
    shown = base if severity is None else base.filter(F.col("severity") == severity)
    return (shown.withColumn("_j", F.lit(1)).join(F.broadcast(counts), "_j").drop("_j")
            .select("id", "skuCode", "location", "severity", "severityRank", "packDate", "shipDate",
                    "suggestedPackQty", "feasiblePackQty", "rawShortfallPct", "approved",
                    "criticalRuns", "highRuns", "approvedRuns")
            .orderBy("severityRank", "packDate", "id"))


def pack_day_status(runs: DataFrame, projection: DataFrame) -> DataFrame:
    """Each run day marked At Risk (projected stock negative) or Pack Day, with the ship day."""
    joined = projection.join(runs.select("id", "shipDate"), "id")
    status = (F.when(F.col("projectedInventory") < 0, F.lit("At Risk"))
              .when(F.col("packQty") > 0, F.lit("Pack Day")).otherwise(F.lit("Planned")))
    return joined.select("id", "date", "projectedInventory", "packQty", status.alias("status"),
                         (F.col("date") == F.col("shipDate")).alias("isShipDay"))
