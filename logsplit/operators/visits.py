"""Visits of a device: page views no further apart than a gap, and what happens inside them.

A third of all views may come from one device. So views are first summed up to fragments:
the views of one device within a block of time no longer than the gap, which always belong
to one visit. Only fragments, of which a device has few, are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsplit.operators.split import display_row, page_row

#: Inactivity that ends a visit, in milliseconds.
SESSION_GAP_MS = 30 * 60 * 1000
#: Pages from a product to its payment.
PURCHASE_STEPS = ("good_detail", "cart", "trade", "payment")
#: Longest fragment whose views are kept one by one: a device has no more than so many times in it.
STEP_BLOCK_MS = 60_000
#: Time after an impression in which a view of the same item counts as its opening.
CLICK_WINDOW_MS = 86_400_000


def fragments(pages: DataFrame, block_ms: int, *sums: Column) -> DataFrame:
    """``mid, _start, _end`` and ``sums`` of each device's views within a block of ``block_ms`` milliseconds."""
    # Division rounds toward zero, so the times before zero have blocks of their own.
    block = [F.expr(f"ts div {block_ms}").alias("_block"), (F.col("ts") < 0).alias("_before_zero")]
    views = pages.where(F.col("mid").isNotNull()).groupBy("mid", *block)
    return views.agg(F.min("ts").alias("_start"), F.max("ts").alias("_end"), *sums).drop("_block", "_before_zero")


def chained(parts: DataFrame, gap_ms: int) -> DataFrame:
    """The fragments with ``_visit``, which numbers the visits of a device from 1."""
    line = Window.partitionBy("mid").orderBy("_start")
    starts_visit = F.coalesce(F.col("_start") - F.lag("_end").over(line) > gap_ms, F.lit(True))
    parts = parts.withColumn("_new", starts_visit.cast("int"))
    return parts.withColumn("_visit", F.sum("_new").over(line.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def visit_funnel(pages: DataFrame, steps: tuple[str, ...] = PURCHASE_STEPS, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """How many visits get to each of the different pages ``steps``, one after the other.

    A visit reaches a step at its first view of that page that isn't before it reached the
    step before. Other pages may come between. Each fragment says how far a visit gets in
    it from any step, and a visit's fragments are then followed in order.
    """
    step = F.array_position(F.lit(list(steps)), F.col("page_id")).cast("int")
    seen = F.array_sort(F.collect_set(F.when(step > 0, F.struct("ts", step.alias("step")))))
    parts = chained(fragments(pages, min(STEP_BLOCK_MS, gap_ms + 1), seen.alias("seen")), gap_ms)

    def after(reached: Column, view: Column) -> Column:
        return F.transform(reached, lambda at: F.when(at == view["step"] - 1, view["step"]).otherwise(at))

    moves = F.aggregate("seen", F.sequence(F.lit(0), F.lit(len(steps))), after)
    parts = parts.where(F.size("seen") > 0).select("mid", "_visit", "_start", moves.alias("moves"))
    visits = parts.groupBy("mid", "_visit").agg(F.array_sort(F.collect_list(F.struct("_start", "moves"))).alias("parts"))
    reached = F.aggregate("parts", F.lit(0), lambda at, part: F.get(part["moves"], at))
    visits = visits.select("mid", reached.alias("reached")).where("reached > 0")
    counts = visits.select("mid", F.explode(F.sequence(F.lit(1), "reached")).alias("step")).groupBy("step")
    counts = counts.agg(F.count("*").alias("visits"), F.count_distinct("mid").alias("devices"))

    named = pages.sparkSession.createDataFrame(list(enumerate(steps, 1)), "step INT, page_id STRING")
    rows = named.join(counts, "step", "left").fillna(0, ["visits", "devices"])
    before = F.lag("visits").over(Window.orderBy("step"))  # one row per step
    return rows.withColumn("from_previous", F.when(before > 0, F.col("visits") / before))


def item_events(records: DataFrame) -> DataFrame:
    """Impressions and page views of items as ``mid, item_type, item, ts, shown``, from page records."""
    def event(row: Column, prefix: str, shown: bool) -> Column:
        fields = [row["mid"], row[f"{prefix}_item_type"].alias("item_type"), row[f"{prefix}_item"].alias("item"), row["ts"]]
        return F.struct(*fields, F.lit(shown).alias("shown"))

    shown = F.transform("displays", lambda element: event(display_row(element), "display", True))
    view = F.array(event(page_row(), "page", False))
    return records.select(F.inline(F.concat(view, F.coalesce(shown, F.slice(view, 1, 0)))))


def click_through(events: DataFrame, window_ms: int = CLICK_WINDOW_MS) -> DataFrame:
    """Impressions of each item, and how many of them its device opened within the time after.

    Views and impressions of one item on one device meet in blocks as long as the window,
    where views also stand in the block before theirs. The next view after an impression
    is then found in one pass over its block, without pairing them.
    """
    known = F.col("mid").isNotNull() & F.col("item_type").isNotNull() & F.col("item").isNotNull()
    block = F.expr(f"ts div {window_ms}")
    # An impression that nothing can match needs no block and is spread by its time.
    blocks = F.when(~F.col("shown"), F.array(block - 1, block)).otherwise(F.array(F.when(known, block).otherwise(F.col("ts"))))
    placed = events.where(known | F.col("shown")).select("*", F.explode(blocks).alias("block"))
    # One row for each time, so that many events at one time weigh no more than one.
    key = ["mid", "item_type", "item", "block"]
    own = F.col("shown").cast("long")
    times = placed.groupBy(*key, "ts").agg(F.sum(own).alias("impressions"), F.min("shown").alias("only_shown"))
    later = Window.partitionBy(*key).orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.min(F.when(~F.col("only_shown"), F.col("ts"))).over(later)
    opened = F.when(known & (following - F.col("ts") <= window_ms), F.col("impressions")).otherwise(0)
    items = times.withColumn("opened", opened).where("impressions > 0").groupBy("item_type", "item")
    items = items.agg(F.sum("impressions").alias("impressions"), F.sum("opened").alias("opened"))
    return items.select(
        F.col("item_type").alias("display_item_type"),
        F.col("item").alias("display_item"),
        "impressions",
        "opened",
        (F.col("opened") / F.col("impressions")).alias("open_rate"),
    )
