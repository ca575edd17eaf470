"""Baskets (one set of items per title) and the pruning passes that precede mining.

Baskets are kept in two forms: ``(basket, items array)`` for mining, and the long form
``(basket, item)`` for counting and pruning, where every step is a map-side combined
aggregate or a join. Nothing groups by item into a single task: a name credited on a
third of all titles is counted with partial aggregation and joined with skew splitting.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrules.session import new_run_dir

log = logging.getLogger(__name__)


def baskets_from_pairs(pairs: DataFrame, basket: str, item: str, items: str = "items") -> DataFrame:
    """Group ``(basket, item)`` pairs into sorted sets; null items are left out.

    A basket whose items are all null gives no row.
    """
    return (pairs.where(F.col(item).isNotNull())
            .groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias(items)))


def explode_baskets(baskets: DataFrame, basket: str, items: str = "items", item: str = "item") -> DataFrame:
    return baskets.select(basket, F.explode(items).alias(item))


def item_frequency(baskets: DataFrame, basket: str, items: str = "items",
                   item: str = "item", count: str = "baskets") -> DataFrame:
    """The number of baskets holding each item (baskets must hold distinct items)."""
    return (explode_baskets(baskets, basket, items, item)
            .groupBy(item).agg(F.count(F.lit(1)).alias(count)))


def frequent_items(baskets: DataFrame, basket: str, min_count: int, items: str = "items",
                   item: str = "item", count: str = "baskets") -> DataFrame:
    """Items held by at least ``min_count`` baskets (inclusive)."""
    return (item_frequency(baskets, basket, items, item, count)
            .where(F.col(count) >= F.lit(min_count)))


def keep_items(baskets: DataFrame, basket: str, keep: DataFrame, items: str = "items",
               item: str = "item", min_size: int = 2) -> DataFrame:
    """Remove items outside ``keep`` from every basket; keep baskets left with ``min_size`` items."""
    long = explode_baskets(baskets, basket, items, item)
    kept = long.join(keep.select(item), item, "left_semi")
    return (kept.groupBy(basket).agg(F.array_sort(F.collect_list(item)).alias(items))
            .where(F.size(items) >= F.lit(min_size)))


def prune_once(baskets: DataFrame, basket: str, min_count: int, items: str = "items",
               min_size: int = 2) -> DataFrame:
    """One pass: drop items in fewer than ``min_count`` baskets, then small baskets.

    Items are not recounted afterwards, so a kept item may end up in fewer than
    ``min_count`` of the kept baskets. The frequent items are stored before the join. Their size
    is known then: while they are few, the baskets are not shuffled by item. With many, adaptive
    execution can split an item that fills many baskets, as the other side isn't an aggregate of
    the same stage.
    """
    spark = baskets.sparkSession
    path = new_run_dir(spark, "frequent-items")
    frequent_items(baskets, basket, min_count, items).write.parquet(path)
    return keep_items(baskets, basket, spark.read.parquet(path), items, min_size=min_size)


def prune_to_fixpoint(baskets: DataFrame, basket: str, min_count: int, checkpoint_dir: str,
                      items: str = "items", min_size: int = 2
                      ) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Repeat :func:`prune_once`, recounting each time, until a pass changes nothing.

    The result is the largest set of items, with baskets restricted to it, in which every
    basket holds at least ``min_size`` items and every item is in at least ``min_count``
    baskets; it does not depend on the order of removals. Each pass is written under
    ``checkpoint_dir`` so the lineage stays one pass long. Returns the baskets and the
    ``(pass, baskets left)`` history.
    """
    spark = baskets.sparkSession
    current = baskets
    size = current.select(F.coalesce(F.sum(F.size(items)), F.lit(0))).first()[0]
    history: list[tuple[int, int]] = []
    for step in itertools.count(1):  # every pass but the last removes something
        path = f"{checkpoint_dir}/pass-{step}"
        prune_once(current, basket, min_count, items, min_size).write.mode("overwrite").parquet(path)
        pruned = spark.read.parquet(path)
        left, new_size = pruned.select(F.count(F.lit(1)),
                                       F.coalesce(F.sum(F.size(items)), F.lit(0))).first()
        history.append((step, left))
        log.info("prune pass %d: %d baskets left", step, left)
        if new_size == size:
            return pruned, history
        current, size = pruned, new_size


def one_hot(baskets: DataFrame, vocabulary: list, items: str = "items", out: str = "flags") -> DataFrame:
    """Membership flags over a sorted vocabulary: ``flags[i]`` is true when ``vocabulary[i]`` is held."""
    element = baskets.schema[items].dataType.elementType.simpleString()
    vocab = F.array(*[F.lit(v) for v in vocabulary]).cast(f"array<{element}>")
    return baskets.withColumn(out, F.transform(vocab, lambda v: F.array_contains(items, v))).drop(items)
