"""Frequent sets of genres and of people credited together, kept current while documents arrive.

A batch is counted on its own and added to stored counts. Sets of two and more items are *tracked*: their
counts over all baskets are exact. No other set is in more than ``unseen`` baskets. A batch raises that bound
by the most it holds of any untracked set, and only when the bound reaches the threshold could a set have
become frequent unnoticed: then, and when a name outside the tracked ones has become frequent, all baskets are
mined again, down to half the threshold. While arrivals resemble what is stored, that happens about once each
time the collection doubles.

Pruning rare names doesn't change how many baskets hold a set of two kept names. It does change the number of
kept baskets, so these are recounted in one pass over the stored baskets after a batch in which a name has
crossed its threshold.

Every document arrives once; its people are named as the person table has them at that time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.operators.baskets import item_frequency, keep_items
from reelrules.operators.mining import exact_min_count, frequent_itemsets
from reelrules.sources.tables import FINISHED, built_once, literal_table
from reelrules.streaming.common import run_available, stream_table, write_batch

BASKET = "basket long, items array<string>, kind string, batch_id long"
CURRENT = "kind string, items array<string>, freq bigint, support double"
FIGURES = "baskets long, kept long, least long, unseen long, mined boolean"


@dataclass(frozen=True)
class Kind:
    """What one kind of basket holds, and when its sets and names are frequent.

    ``baskets`` turns documents into ``(basket, items)``. With ``name_share``, names in fewer than that share of
    all baskets (and never fewer than 2) are dropped, then baskets left with fewer than two names.
    """

    baskets: Callable[[DataFrame], DataFrame]
    support: float
    name_share: float | None = None

    def least(self, baskets: int) -> int:
        return 0 if self.name_share is None else max(2, exact_min_count(self.name_share, baskets))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _summed(parts: list[DataFrame], key: str) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy(key).agg(F.sum("freq").alias("freq"))


def _sets(baskets: DataFrame, n: int, least: int) -> DataFrame:
    """Sets of two and more items in at least ``least`` of ``n`` baskets."""
    return (frequent_itemsets(baskets, Fraction(least, max(n, 1)), n=n if least <= n else 0)
            .where(F.size("items") > 1).select("items", "freq"))


def _holding(baskets: DataFrame, sets: DataFrame) -> DataFrame:
    """How many baskets hold each of the given sets; sets that none holds are left out."""
    alike = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("copies"))
    by_item = alike.select(F.explode("items").alias("first"), F.col("items").alias("held"), "copies")
    return (sets.select("items", F.col("items")[0].alias("first")).join(by_item, "first")
            .where(F.size(F.array_except("items", "held")) == 0)
            .groupBy("items").agg(F.sum("copies").alias("freq")))


def _advance(spark: SparkSession, kind: Kind, fresh: DataFrame, every: DataFrame, before: str | None, out: str) -> DataFrame:
    """Add the baskets ``fresh`` to the state in folder ``before``, write the new state to ``out``, and return the
    frequent sets. ``every`` is all baskets, the fresh ones included; it is read only where the stored counts
    don't suffice."""
    def old(name: str) -> DataFrame:
        return spark.read.parquet(f"{before}/{name}")

    past = old("figures").first() if before else None
    arrived = fresh.count()
    baskets = arrived + (past.baskets if past else 0)
    least = kind.least(baskets)

    counts = item_frequency(fresh, "basket", count="freq").select("item", "freq", F.lit(0).alias("was"), F.lit(False).alias("tracked"))
    if past:
        counts = counts.unionByName(old("names").select("item", "freq", F.col("freq").alias("was"), "tracked"))
    counts = _stored(counts.groupBy("item").agg(F.sum("freq").alias("freq"), F.sum("was").alias("was"),
                                                F.max("tracked").alias("tracked")), f"{out}/counts")
    frequent = F.col("freq") >= least

    def restricted(df: DataFrame, names: F.Column) -> DataFrame:
        if kind.name_share is None:
            return df.select("basket", "items")
        return keep_items(df, "basket", counts.where(names))

    # Single items and the number of kept baskets.
    same = past is not None and counts.where(frequent != (F.col("was") >= past.least)).isEmpty()
    added = _stored(restricted(fresh if same or kind.name_share is None else every, frequent), f"{out}/kept")
    kept, singles = added.count(), [item_frequency(added, "basket", count="freq")]
    if past and (same or kind.name_share is None):
        kept, singles = kept + past.kept, singles + [old("singles")]
    singles = _stored(_summed(singles, "item"), f"{out}/singles")
    threshold = exact_min_count(kind.support, kept)

    # Larger sets: add up, unless one may have become frequent unnoticed.
    unseen = threshold
    if past and past.unseen < threshold and (kind.name_share is None or counts.where(frequent & ~F.col("tracked")).isEmpty()):
        new = _stored(restricted(fresh, F.col("tracked")), f"{out}/fresh")
        n, level = new.count(), max(1, (threshold - past.unseen) // 8)
        most = _sets(new, n, level).join(old("sets"), "items", "left_anti").agg(F.max("freq")).first()[0]
        unseen = past.unseen + (most or min(n, level - 1))
    mined = unseen >= threshold
    if mined:
        unseen = threshold // 2
        tracked = F.col("freq") >= least - least // 4
        whole = _stored(restricted(every, tracked), f"{out}/whole")
        sets = _sets(whole, whole.count(), unseen + 1)
    else:
        tracked = F.col("tracked")
        sets = _summed([old("sets"), _holding(new, old("sets"))], "items").where(F.col("freq") > unseen)
    sets = _stored(sets, f"{out}/sets")
    counts.select("item", "freq", tracked.alias("tracked")).write.parquet(f"{out}/names")
    literal_table(spark, [(baskets, kept, least, unseen, mined)], FIGURES).write.parquet(f"{out}/figures")

    # Tracked sets may hold names that are not kept now.
    of_kept = (sets.where(F.col("freq") >= threshold).select("items", "freq", F.explode("items").alias("item"))
               .join(singles.select("item"), "item", "left_semi")
               .groupBy("items", "freq").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.size("items")))
    found = singles.where(F.col("freq") >= threshold).select(F.array("item").alias("items"), "freq")
    return found.unionByName(of_kept.select("items", "freq")).withColumn("support", F.col("freq") / F.lit(kept))


def finished_batches(spark: SparkSession, out: str) -> dict[int, str]:
    """Number and folder of every batch whose state is complete, in order."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    found = hadoop.Path(out).getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hadoop.Path(f"{out}/state/*/*/{FINISHED}"))
    folders = [status.getPath().getParent() for status in found or []]
    return dict(sorted((int(folder.getParent().getName()), folder.toString()) for folder in folders))


def start_itemset_stream(spark: SparkSession, feed_folder: str, kinds: dict[str, Kind], out: str,
                         max_files_per_trigger: int | None = None):
    """Count the title documents that came since the last call, and publish the frequent sets after each batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        past = [folder for number, folder in finished_batches(spark, out).items() if number < batch_id]
        fresh = [kind.baskets(batch).select(F.col("basket").cast("long"), "items", F.lit(name).alias("kind"))
                 for name, kind in kinds.items()]
        write_batch(reduce(DataFrame.unionByName, fresh), f"{out}/baskets", batch_id, "kind")
        log = spark.read.schema(BASKET).parquet(f"{out}/baskets").where(F.col("batch_id") <= batch_id)

        def build(folder: str) -> None:
            for name, kind in kinds.items():
                every = log.where(F.col("kind") == name)
                found = _advance(spark, kind, every.where(F.col("batch_id") == batch_id), every,
                                 f"{past[-1]}/{name}" if past else None, f"{folder}/{name}")
                found.select(F.lit(name).alias("kind"), "items", "freq", "support").write.mode("append").parquet(f"{folder}/current")

        built_once(spark, f"{out}/state/{batch_id}", build)

    stream = stream_table(spark, feed_folder, "title_docs", max_files_per_trigger=max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")


def current_itemsets(spark: SparkSession, out: str) -> DataFrame:
    """The frequent sets as of the last finished batch."""
    folders = list(finished_batches(spark, out).values())
    return spark.read.schema(CURRENT).parquet(f"{folders[-1]}/current") if folders else spark.createDataFrame([], CURRENT)
