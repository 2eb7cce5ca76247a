"""Totals of the revenue that short deliveries put at risk, without listing what they touch.

The risk trace has a row for every short purchase order and every sales order that waits for one of
its items. Their number grows with the product of both, so the totals are counted instead. Each order
row waits for the deliveries of its item at its site from the order's last ship date on to its own,
and these are counted by date. Where a purchase order and a sales order share several items, only the
first of these counts, and the others are taken off. They are counted by set of items, not listed: each
set that one order has is compared with the purchase orders that have the same set, by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.functions.rounding import round_half_even as rn
from cratewise.operators.dashboard import slice_fact
from cratewise.operators.keys import reliable_checkpoint
from cratewise.operators.risk_links import ITEM, counted_twice, order_rows, short_items, waiting_orders
from cratewise.operators.star import StarSchema

MOST_ITEMS = 8  # orders with more items have too many sets of items; their links are listed


def _less(df: DataFrame, gone: DataFrame, keys: list[str]) -> DataFrame:
    """Take the ``n`` links in ``gone`` off ``links`` and keep the rows that have any left."""
    return (df.join(gone.groupBy(*keys).agg(F.sum("n").alias("gone")), keys, "left")
            .withColumn("links", F.col("links") - F.coalesce("gone", F.lit(0))).filter("links > 0"))


def _baskets(df: DataFrame, key: str, *columns: str | Column) -> DataFrame:
    """The items of each order in ``basket``, sorted, for orders with several of them."""
    return (df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.struct(*ITEM).alias("item"), *columns))).alias("basket"))
            .filter(F.size("basket") > 1))


def _item_sets(baskets: DataFrame, key: str) -> DataFrame:
    """Every set of two or more items of each basket: ``items``, and ``rows`` with their other columns."""
    none = F.filter("basket", lambda x: F.lit(False))
    sets = F.aggregate("basket", F.array(none), lambda sets, x: F.concat(sets, F.transform(sets, lambda s: F.array_append(s, x))))
    return (baskets.select(key, F.explode(F.filter(sets, lambda s: F.size(s) > 1)).alias("rows"))
            .withColumn("items", F.col("rows.item")))


def counted_again(star: StarSchema, lines: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many links beside a better one of the same two orders each order row and each PO line has.

    The first table has ``n`` by ``order``, item and ``ShipDateKey``, the second by ``po`` and item; both
    may have several rows of a key. A link is beside a better one if the two orders also share an item that
    the purchase order lists before. Adding up the sets of shared items that end with the link's own item,
    with a minus for those of odd size, counts each such link once, however many items come before.
    """
    place = F.struct("DeliveryDateKey", F.col("SKUCode").isNull().alias("unknown"), "SKUCode").alias("place")
    known = lines.join(star.dim_product.select("SKUKey", "SKUCode"), "SKUKey", "left")
    purchases, sales = _baskets(known, "po", place), _baskets(orders, "order", "LastShip", "ships")
    # the order of two lines with the same item code and day depends on the sales order as well
    listed = (F.size("basket") > MOST_ITEMS) | (F.size(F.array_distinct("basket.place")) < F.size("basket"))
    long = F.size("basket") > MOST_ITEMS
    others = [counted_twice(star, lines, orders.join(sales.filter(long).select("order"), "order", "left_semi")),
              counted_twice(star, lines.join(purchases.filter(listed).select("po"), "po", "left_semi"),
                            orders.join(sales.filter(long).select("order"), "order", "left_anti"))]
    others = reliable_checkpoint(others[0].unionByName(others[1])).withColumn("n", F.lit(1).cast("bigint"))

    bought = (_item_sets(purchases.filter(~listed), "po")
              .select("po", "items", F.col("rows.place.DeliveryDateKey").alias("days"),
                      (F.array_position("rows.place", F.array_max("rows.place")) - 1).cast("int").alias("last")))
    sold = _item_sets(sales.filter(~long), "order").withColumn("ends", F.col("rows.LastShip"))
    sign = F.when(F.size("items") % 2 == 0, F.lit(1)).otherwise(F.lit(-1)).cast("bigint")

    def awaited(days: Column, ends: Column) -> Column:
        return F.forall(F.arrays_zip(days.alias("day"), ends.alias("end")), lambda x: x["day"] <= x["end"])

    def by_items(df: DataFrame, *columns: str) -> DataFrame:
        return (df.groupBy("items", *columns).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("items").agg(F.collect_list(F.struct(*columns, "n")).alias("same")))

    def first_ship(x: Column) -> Column:
        day = F.get(x["days"], x["last"])
        return F.filter(F.get(F.col("rows"), x["last"])["ships"], lambda s: s["ShipDateKey"] >= day)[0]["ShipDateKey"]

    found = F.transform(F.filter("same", lambda x: awaited(x["days"], F.col("ends"))), lambda x: F.struct(
        F.get(F.col("items"), x["last"]).alias("item"), first_ship(x).alias("ShipDateKey"), (x["n"] * sign).alias("n")))
    of_orders = (sold.join(by_items(bought, "days", "last"), "items").select("order", F.inline(found))
                 .select("order", "item.*", "ShipDateKey", "n"))
    number = F.aggregate(F.filter("same", lambda x: awaited(F.col("days"), x["ends"])), F.lit(0).cast("bigint"), lambda n, x: n + x["n"])
    of_purchases = (bought.join(by_items(sold, "ends"), "items")
                    .select("po", F.get("items", F.col("last")).alias("item"), (number * sign).alias("n")).select("po", "item.*", "n"))
    return (of_orders.unionByName(others.select(of_orders.columns)), of_purchases.unionByName(others.select(of_purchases.columns)))


def risk_totals(star: StarSchema, commodity: str | None = None, location_code: str | None = None,
                min_shortage: float = 100, by_site: bool = False, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """``(RevenueAtRisk, Vendors, Customers)`` of the risk trace in one row.

    With ``by_site`` there is a row for each ``LocationKey`` that has a trace of its own. A missing name
    counts as one more name. ``approximate`` estimates the numbers of names with a relative standard
    deviation of ``rsd``; the revenue is exact always.
    """
    inbound, inventory, demand = (slice_fact(f, star, commodity, location_code)
                                  for f in (star.fact_inbound, star.fact_inventory, star.fact_demand))
    # each is read several times
    lines = reliable_checkpoint(short_items(star, inbound, inventory, min_shortage, by_site))
    orders = reliable_checkpoint(waiting_orders(star, demand, lines))
    of_orders, of_purchases = counted_again(star, lines, orders)

    def by_day(df: DataFrame, day: str) -> DataFrame:
        """For each item how many rows of ``df`` fall on each day."""
        return (df.groupBy(*ITEM, F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("n"))
                .groupBy(*ITEM).agg(F.collect_list(F.struct("day", "n")).alias("days")))

    def links(wanted) -> Column:
        return F.aggregate(F.filter("days", lambda d: wanted(d["day"])), F.lit(0).cast("bigint"), lambda n, d: n + d["n"])

    def names(name: str) -> Column:
        number = F.approx_count_distinct(name, rsd) if approximate else F.countDistinct(name)
        return number + F.max(F.col(name).isNull().cast("int"))

    rows = (order_rows(orders).join(by_day(lines, "DeliveryDateKey"), ITEM)
            .withColumn("links", links(lambda day: (day > F.col("Previous")) & (day <= F.col("ShipDateKey")))).drop("days"))
    deliveries = (lines.join(by_day(orders, "LastShip"), ITEM)
                  .withColumn("links", links(lambda day: day >= F.col("DeliveryDateKey"))).drop("days"))
    site = ["LocationKey"] if by_site else []
    revenue = rn(-F.col("Qty") * F.col("UnitPrice"), 2).cast("decimal(28,6)") * F.col("links")
    customers = (_less(rows, of_orders, ["order", *ITEM, "ShipDateKey"]).groupBy(*site)
                 .agg(F.sum(revenue).cast("double").alias("RevenueAtRisk"), names("CustomerName").alias("Customers")))
    vendors = _less(deliveries, of_purchases, ["po", *ITEM]).groupBy(*site).agg(names("VendorName").alias("Vendors"))
    both = customers.join(vendors, site) if by_site else customers.crossJoin(vendors)  # a row each
    return both.select(*site, F.coalesce("RevenueAtRisk", F.lit(0.0)).alias("RevenueAtRisk"),
                       *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("Vendors", "Customers")))
