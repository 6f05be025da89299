"""Items whose prices move together, so that capital isn't spread over one and the same risk."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Changes (items times days) of a block. A task holds two blocks, and every item is sent to as many
#: tasks as there are blocks, so large blocks save traffic.
BLOCK_CHANGES = 2_000_000
#: As many blocks there are at least, if they have ``TILE_ITEMS`` items, to keep a cluster busy.
MIN_BLOCKS = 12
#: Items of each side in one matrix product.
TILE_ITEMS = 1000

_PARTNERS = "type_id long, partner_id long, correlation double, days long"


def price_changes(history: DataFrame) -> DataFrame:
    """Logarithm of each day's mean price over that of the calendar day before, per item."""
    days = history.where("avgPrice > 0 AND date IS NOT NULL AND type_id IS NOT NULL").groupBy(
        "type_id", "date").agg(F.max("avgPrice").alias("price"))
    in_time = Window.partitionBy("type_id").orderBy("date")
    follows = F.datediff("date", F.lag("date").over(in_time)) == 1
    return (days.withColumn("change", F.when(follows, F.ln(F.col("price") / F.lag("price").over(in_time))))
            .where("change IS NOT NULL").select("type_id", F.unix_date("date").alias("day"), "change"))


def _correlations(a: np.ndarray, b: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``a`` with every row of ``b`` over the columns that both
    have (the others are NaN), and the number of these columns. NaN where it isn't defined."""
    has_a, has_b = ~np.isnan(a), ~np.isnan(b)
    in_a, in_b = has_a.astype(float), has_b.astype(float)
    xa, xb = np.where(has_a, a, 0.0), np.where(has_b, b, 0.0)
    days = in_a @ in_b.T
    sum_a, sum_b = xa @ in_b.T, in_a @ xb.T
    squares_a, squares_b = (xa * xa) @ in_b.T, in_a @ (xb * xb).T
    var_a, var_b = days * squares_a - sum_a ** 2, days * squares_b - sum_b ** 2
    # Without its mean, an item whose changes are all equal has only zeros.
    valid = (days >= min_days) & xa.any(axis=1)[:, None] & xb.any(axis=1)
    # Rounding can hide that all changes of an item are equal; look at those pairs one by one.
    for i, j in np.argwhere(valid & ((var_a <= 1e-9 * days * squares_a) | (var_b <= 1e-9 * days * squares_b))):
        both = has_a[i] & has_b[j]
        valid[i, j] = np.ptp(a[i, both]) > 0 and np.ptp(b[j, both]) > 0
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (days * (xa @ xb.T) - sum_a * sum_b) / np.sqrt(var_a * var_b)
    return np.where(valid, np.clip(found, -1.0, 1.0), np.nan), days


def _best(found: dict[str, np.ndarray], k: int) -> dict[str, np.ndarray]:
    """The k best partners of every item among ``found`` pairs, ties to the lower id."""
    order = np.lexsort((found["partner_id"], -found["correlation"].round(12), found["type_id"]))
    items = found["type_id"][order]
    top = order[np.arange(len(items)) - np.searchsorted(items, items) < k]
    return {name: values[top] for name, values in found.items()}


def _best_of_tile(ids: np.ndarray, partners: np.ndarray, found: np.ndarray, days: np.ndarray, k: int
                  ) -> dict[str, np.ndarray]:
    """The k best partners of every item (row) among those of the tile (columns)."""
    behind = np.where(np.isnan(found), np.inf, -found.round(12))
    last = min(k, len(partners)) - 1
    item, partner = np.nonzero((behind <= np.partition(behind, last, axis=1)[:, last:last + 1]) & (behind < np.inf))
    return _best({"type_id": ids[item], "partner_id": partners[partner], "correlation": found[item, partner],
                  "days": days[item, partner].astype(np.int64)}, k)


def block_count(items: int, days: int, block_items: int | None = None) -> int:
    """Into how many blocks to deal items whose history spans ``days``."""
    if block_items is None:
        most = max(1, BLOCK_CHANGES // max(1, days))
        return max(1, -(-items // most), min(MIN_BLOCKS, -(-items // TILE_ITEMS)))
    return max(1, -(-items // block_items))


def co_moving_items(history: DataFrame, k: int = 5, min_days: int = 30, block_items: int | None = None) -> DataFrame:
    """For each item, the ``k`` items whose daily price changes correlate most closely with its own.

    Two items are compared over the days on which both changed, if there are at least ``min_days``;
    an item without any variation there has no correlation. Correlations that agree to 12 decimals
    are ties, which go to the lower id.

    Items are dealt into blocks, of ``block_items`` or as many as a task can hold. One task compares
    two blocks by matrix products and keeps only the ``k`` best partners of each item, so pairs never
    become rows, and a pair is computed once for both of its items.
    """
    changes = price_changes(history)
    items = changes.groupBy("type_id").agg(F.collect_list("day").alias("days"), F.collect_list("change").alias("changes")
                                           ).where(F.size("days") >= min_days)
    count, span = history.agg(F.count_distinct("type_id"), F.datediff(F.max("date"), F.min("date"))).first()
    blocks = block_count(count, (span or 0) + 1, block_items)
    own = F.pmod(F.xxhash64("type_id"), F.lit(blocks)).cast("int")
    dealt = (items.withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("type_id")
        first_day = min(int(d.min()) for d in pair["days"])
        width = max(int(d.max()) for d in pair["days"]) - first_day + 1

        def tiles(block: int) -> list[tuple[np.ndarray, np.ndarray]]:
            rows = pair[pair["block"] == block]
            values = np.full((len(rows), width), np.nan)
            for row, days, found in zip(values, rows["days"], rows["changes"]):
                # The correlation doesn't depend on the mean; without it less is lost to rounding.
                row[np.asarray(days) - first_day] = np.asarray(found) - (np.mean(found) if np.ptp(found) > 0 else 0.0)
            ids = rows["type_id"].to_numpy()
            return [(ids[i:i + TILE_ITEMS], values[i:i + TILE_ITEMS]) for i in range(0, len(ids), TILE_ITEMS)]

        first, second = int(pair["first"].iloc[0]), int(pair["second"].iloc[0])
        left = tiles(first)
        right = left if first == second else tiles(second)
        best = []
        for i, (ids, values) in enumerate(left):
            for j, (partners, others) in enumerate(right):
                if first == second and j < i:
                    continue  # compared already, the other way round
                found, days = _correlations(values, others, min_days)
                if first == second and j == i:
                    upper = np.triu(found, 1)
                    found = upper + upper.T
                    np.fill_diagonal(found, np.nan)
                else:
                    best.append(_best_of_tile(partners, ids, found.T, days.T, k))
                best.append(_best_of_tile(ids, partners, found, days, k))
        if not best:
            return pd.DataFrame(columns=["type_id", "partner_id", "correlation", "days"])
        return pd.DataFrame(_best({name: np.concatenate([b[name] for b in best]) for name in best[0]}, k))

    partners = (dealt.repartition(blocks * (blocks + 1) // 2, "first", "second")
                .groupBy("first", "second").applyInPandas(compare, _PARTNERS))
    order = Window.partitionBy("type_id").orderBy(F.desc(F.round("correlation", 12)), "partner_id")
    return (partners.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
            .select("type_id", "rank", "partner_id", "correlation", "days"))
