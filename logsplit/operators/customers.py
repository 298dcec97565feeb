"""What customers do across devices and items: devices that share users, and items bought together."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsplit.operators.components import connected

#: Item type of a page whose item lists the goods of one checkout.
BASKET_TYPE = "sku_ids"


def link_devices(context: DataFrame, path: str) -> DataFrame:
    """``mid, group_id, devices, users``: devices on which the same users log in, directly or over others.

    ``context`` has ``mid`` and ``user_id``; ``path`` is a new folder in shared storage.
    A group is named by its least device and counts its devices and users. A device
    without a user, or whose users have no other device, is a group of its own.

    Each device of a user is linked to the least of them, so a user with many devices
    gives as many links and never their pairs.
    """
    user = F.when(F.col("user_id") != "", F.col("user_id")).alias("user_id")
    seen = context.where(F.col("mid").isNotNull()).select("mid", user).distinct()
    seen.write.parquet(posixpath.join(path, "seen"))
    seen = context.sparkSession.read.schema(seen.schema).parquet(posixpath.join(path, "seen"))

    logins = seen.where(F.col("user_id").isNotNull())
    users = logins.groupBy("user_id").agg(F.min("mid").alias("first_mid"))
    links = logins.join(users, "user_id").where("mid != first_mid")
    groups = connected(links.select(F.col("mid").alias("a"), F.col("first_mid").alias("b")), posixpath.join(path, "links"))

    def grouped(rows: DataFrame) -> DataFrame:
        """The rows with the group of their ``mid``."""
        return rows.join(groups.toDF("mid", "group_id"), "mid", "left").withColumn("group_id", F.coalesce("group_id", "mid"))

    # All devices of a user are in one group, so the user counts there by any one of them.
    members = grouped(seen.select("mid").distinct())
    sizes = members.select("group_id", F.lit(1).alias("device"), F.lit(0).alias("user")).unionByName(
        grouped(users.select(F.col("first_mid").alias("mid"))).select("group_id", F.lit(0).alias("device"), F.lit(1).alias("user"))
    )
    sizes = sizes.groupBy("group_id").agg(F.sum("device").alias("devices"), F.sum("user").alias("users"))
    return members.join(sizes, "group_id").select("mid", "group_id", "devices", "users")


def bought_together(pages: DataFrame) -> DataFrame:
    """``item_a, item_b, baskets, lift`` for each two items that some checkout holds both.

    A basket is a page view whose item lists goods, such as ``"12,7"``. Views that are
    equal in all columns are resends and count once. ``lift`` is how much more often the
    two meet than if they were bought independently.
    """
    views = pages.where((F.col("page_item_type") == BASKET_TYPE) & F.col("page_item").isNotNull()).distinct()
    items = F.array_sort(F.array_distinct(F.filter(F.split("page_item", ","), lambda item: item != "")))
    # Equal baskets are counted first, so that a common one is taken apart only once.
    baskets = views.select(items.alias("items")).where(F.size("items") > 0).groupBy("items").agg(F.count("*").alias("n"))
    total = baskets.agg(F.sum("n").cast("double")).scalar()
    held = baskets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").cast("double").alias("held"))

    firsts = baskets.select("items", "n", F.posexplode("items").alias("at", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"), "n")
    pairs = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("baskets"))
    pairs = pairs.join(held.toDF("item_a", "held_a"), "item_a").join(held.toDF("item_b", "held_b"), "item_b")
    lift = F.col("baskets") * total / (F.col("held_a") * F.col("held_b"))
    return pairs.select("item_a", "item_b", "baskets", lift.alias("lift"))
