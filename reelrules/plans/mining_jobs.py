"""Association-rule mining over the catalogue and over the document export.

All presets share one shape: build baskets, optionally prune rare items once, write the
baskets (a lineage cut that also gives ``N`` from file metadata), mine frequent itemsets
with FP-growth at an exact integer threshold, and derive every rule, multi-item
consequents included. Counts before and after pruning and the ten best rules of each run
are written next to the baskets as a report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrules.operators import baskets as bk
from reelrules.operators import genre_prediction, mining, nesting
from reelrules.plans import document_jobs
from reelrules.plans.common import purged_tables, table
from reelrules.session import new_run_dir
from reelrules.sources.tables import literal_table, store_table

log = logging.getLogger(__name__)

# Thresholds of the two workloads: genres, and people credited together.
GENRE_SUPPORT, GENRE_CONFIDENCE = 0.01, 0.5
PEOPLE_SUPPORT, PEOPLE_CONFIDENCE, PEOPLE_MIN_COUNT = 0.001, 0.3, 500


@dataclass
class MiningRun:
    baskets: DataFrame
    n: int
    itemsets: DataFrame
    rules: DataFrame
    report_dir: str


def mine(spark: SparkSession, baskets: DataFrame, name: str, support: float,
         confidence: float, min_count: int | None = None, min_size_after: int = 2,
         num_partitions: int | None = None) -> MiningRun:
    """Prune (when ``min_count`` is given) once, then mine itemsets and rules from ``baskets``.

    ``baskets`` has ``(basket, items)`` with distinct items per row. ``num_partitions`` sets
    the number of FP-growth item groups (default: the partitions of the baskets).
    """
    run = new_run_dir(spark, name)
    store_table(baskets, f"{run}/baskets_in")
    before = spark.read.parquet(f"{run}/baskets_in")
    stages = [("baskets_before_pruning", before.count())]
    if min_count is not None:
        store_table(bk.prune_once(before, "basket", min_count, min_size=min_size_after), f"{run}/baskets")
        kept = spark.read.parquet(f"{run}/baskets")
    else:
        kept = before
    n = kept.count()
    stages.append(("baskets_mined", n))
    if min_count is not None:
        stages.append(("min_count", min_count))
    itemsets = mining.frequent_itemsets(kept, support, n=n, num_partitions=num_partitions)
    itemsets.write.parquet(f"{run}/itemsets")
    itemsets = spark.read.parquet(f"{run}/itemsets")
    rules = mining.association_rules(itemsets, n, confidence)
    rules.write.parquet(f"{run}/rules")
    rules = spark.read.parquet(f"{run}/rules")
    literal_table(spark, stages, "stage string, baskets bigint").write.parquet(f"{run}/report/counts")
    mining.top_rules(rules).write.parquet(f"{run}/report/top_rules")
    mining.top_itemsets(itemsets).write.parquet(f"{run}/report/top_itemsets")
    log.info("%s: %s", name, stages)
    return MiningRun(kept, n, itemsets, rules, f"{run}/report")


# ---------------------------------------------------------------------------------------------
# Baskets from the published catalogue

def _as_basket(df: DataFrame, key: str) -> DataFrame:
    return df.withColumnRenamed(key, "basket")


def genre_basket_set(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = purged_tables(spark, source_dir)
    return _as_basket(bk.baskets_from_pairs(cat["has_genre"], "tconst", "genreName"), "tconst")


def credit_name_baskets(spark: SparkSession, source_dir: str, credit_table: str) -> DataFrame:
    """Per title, the distinct non-null names of the people in one credit table."""
    cat = purged_tables(spark, source_dir)
    named = cat[credit_table].join(cat["person"].select("nconst", "primaryName"), "nconst")
    return _as_basket(bk.baskets_from_pairs(named, "tconst", "primaryName"), "tconst")


def credit_id_baskets(spark: SparkSession, source_dir: str, credit_table: str) -> DataFrame:
    cat = purged_tables(spark, source_dir)
    return _as_basket(bk.baskets_from_pairs(cat[credit_table], "tconst", "nconst"), "tconst")


def _title_baskets(df: DataFrame) -> DataFrame:
    return df.select(F.col("basket").alias("tconst"), "items")


def genre_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each published title's distinct genres, sorted."""
    return _title_baskets(genre_basket_set(spark, source_dir))


def director_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each published title's distinct director names, sorted."""
    return _title_baskets(credit_name_baskets(spark, source_dir, "directs"))


def director_name_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of director baskets holding each name."""
    return bk.item_frequency(credit_name_baskets(spark, source_dir, "directs"), "basket",
                             item="name", count="baskets")


def frequent_director_names(spark: SparkSession, source_dir: str,
                            min_count: int = PEOPLE_MIN_COUNT) -> DataFrame:
    """Director names held by at least ``min_count`` baskets."""
    return bk.frequent_items(credit_name_baskets(spark, source_dir, "directs"), "basket",
                             min_count, item="name", count="baskets")


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that two passes over it do not rebuild it."""
    path = f"{new_run_dir(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)


def prune_director_baskets(spark: SparkSession, source_dir: str,
                           min_count: int = PEOPLE_MIN_COUNT) -> DataFrame:
    """One pruning pass over the director baskets."""
    baskets = _written(spark, credit_name_baskets(spark, source_dir, "directs"), "director-baskets")
    return _title_baskets(bk.prune_once(baskets, "basket", min_count))


def prune_director_baskets_fixpoint(spark: SparkSession, source_dir: str,
                                    min_count: int = PEOPLE_MIN_COUNT) -> DataFrame:
    """Director baskets pruned repeatedly until every kept name is frequent among kept baskets."""
    run = new_run_dir(spark, "prune-fixpoint")
    pruned, history = bk.prune_to_fixpoint(credit_name_baskets(spark, source_dir, "directs"),
                                           "basket", min_count, run)
    literal_table(spark, history, "pass int, baskets bigint").write.parquet(f"{run}/report")
    return _title_baskets(pruned)


def genre_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre baskets as membership flags over the sorted genre vocabulary (standard names only)."""
    baskets = genre_basket_set(spark, source_dir)
    run = new_run_dir(spark, "genre-one-hot")
    vocab_df = (baskets.select(F.explode("items").alias("genreName")).distinct()
                .orderBy("genreName"))
    vocab_df.coalesce(1).write.parquet(f"{run}/vocabulary")
    vocab = [r[0] for r in spark.read.parquet(f"{run}/vocabulary").collect()]
    vocab.sort(key=lambda s: s.encode("utf-8"))
    return bk.one_hot(_title_baskets(baskets), vocab)


# ---------------------------------------------------------------------------------------------
# Itemsets and rules from the published catalogue

def _genre_run(spark: SparkSession, source_dir: str, support: float, confidence: float) -> MiningRun:
    return mine(spark, genre_basket_set(spark, source_dir), "genre-rules", support,
                confidence)


def _people_run(spark: SparkSession, source_dir: str, credit_table: str, min_count: int, support: float, confidence: float,
                by_id: bool = False) -> MiningRun:
    baskets = (credit_id_baskets if by_id else credit_name_baskets)(spark, source_dir, credit_table)
    return mine(spark, baskets, f"{credit_table}-rules", support, confidence,
                min_count)


def genre_itemsets(spark: SparkSession, source_dir: str, support: float = GENRE_SUPPORT,
                   confidence: float = GENRE_CONFIDENCE) -> DataFrame:
    """Every genre set in at least 1 % of genre baskets."""
    return _genre_run(spark, source_dir, support, confidence).itemsets


def top_genre_itemsets(spark: SparkSession, source_dir: str, support: float = GENRE_SUPPORT,
                       confidence: float = GENRE_CONFIDENCE) -> DataFrame:
    """The ten most frequent genre sets."""
    return mining.top_itemsets(_genre_run(spark, source_dir, support, confidence).itemsets)


def genre_rules_relational(spark: SparkSession, source_dir: str, support: float = GENRE_SUPPORT,
                           confidence: float = GENRE_CONFIDENCE) -> DataFrame:
    """Genre association rules at support 0.01 and confidence 0.5."""
    return _genre_run(spark, source_dir, support, confidence).rules


def suggest_missing_genres(spark: SparkSession, source_dir: str, support: float = GENRE_SUPPORT,
                           confidence: float = GENRE_CONFIDENCE) -> DataFrame:
    """Genres that each title probably lacks, by the rules that suggest a single genre.

    Rules are matched with the distinct genre sets, of which there are far fewer than titles.
    """
    run = _genre_run(spark, source_dir, support, confidence)
    rules = run.rules.where(F.size("consequents") == 1).select(
        "antecedents", F.col("consequents")[0].alias("genreName"), "confidence", F.explode("antecedents").alias("item"))
    sets = run.baskets.select("items").distinct()
    held = (sets.select("items", F.explode("items").alias("item")).join(rules, "item")
            .groupBy("items", "antecedents", "genreName", "confidence").agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") == F.size("antecedents")) & ~F.array_contains("items", F.col("genreName"))))
    best = _written(spark, held.groupBy("items", "genreName").agg(F.max("confidence").alias("confidence")),
                    "genre-suggestions")
    return run.baskets.join(best, "items").select(F.col("basket").alias("tconst"), "genreName", "confidence")


def predict_missing_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """One genre for every published title that lists none, learned from credits and title fields.

    Titles whose number ends in 7 teach nothing and are predicted too; the share of them that is right is
    written as a report.
    """
    cat = purged_tables(spark, source_dir)
    credits = reduce(DataFrame.unionByName, [cat[t].select("tconst", "nconst") for t in nesting.PEOPLE_FIELDS])
    run = new_run_dir(spark, "genre-predictions")
    genre_prediction.predict_genres(cat["title"], cat["has_genre"], credits,
                                    F.col("tconst") % 10 == 7).write.parquet(f"{run}/data")
    predicted = spark.read.parquet(f"{run}/data")
    genre_prediction.share_right(predicted, cat["has_genre"]).write.parquet(f"{run}/report")
    log.info("genre predictions: %s", spark.read.parquet(f"{run}/report").first())
    return predicted.select("tconst", "genreName", "held_out")


def top_genre_rules(spark: SparkSession, source_dir: str, support: float = GENRE_SUPPORT,
                    confidence: float = GENRE_CONFIDENCE) -> DataFrame:
    """The ten strongest genre rules."""
    return mining.top_rules(_genre_run(spark, source_dir, support, confidence).rules)


def director_itemsets(spark: SparkSession, source_dir: str,
                      min_count: int = PEOPLE_MIN_COUNT, support: float = PEOPLE_SUPPORT,
                      confidence: float = PEOPLE_CONFIDENCE) -> DataFrame:
    """Frequent co-director name sets after pruning."""
    return _people_run(spark, source_dir, "directs", min_count, support, confidence).itemsets


def producer_itemsets(spark: SparkSession, source_dir: str,
                      min_count: int = PEOPLE_MIN_COUNT, support: float = PEOPLE_SUPPORT,
                      confidence: float = PEOPLE_CONFIDENCE) -> DataFrame:
    """Frequent co-producer name sets after pruning."""
    return _people_run(spark, source_dir, "produces", min_count, support, confidence).itemsets


def director_rules_relational(spark: SparkSession, source_dir: str,
                              min_count: int = PEOPLE_MIN_COUNT, support: float = PEOPLE_SUPPORT,
                              confidence: float = PEOPLE_CONFIDENCE) -> DataFrame:
    """Co-director rules by name."""
    return _people_run(spark, source_dir, "directs", min_count, support, confidence).rules


def top_director_rules(spark: SparkSession, source_dir: str,
                       min_count: int = PEOPLE_MIN_COUNT, support: float = PEOPLE_SUPPORT,
                       confidence: float = PEOPLE_CONFIDENCE) -> DataFrame:
    """The ten strongest co-director rules."""
    return mining.top_rules(_people_run(spark, source_dir, "directs", min_count, support, confidence).rules)


def producer_rules_relational(spark: SparkSession, source_dir: str,
                              min_count: int = PEOPLE_MIN_COUNT, support: float = PEOPLE_SUPPORT,
                              confidence: float = PEOPLE_CONFIDENCE) -> DataFrame:
    """Co-producer rules by name."""
    return _people_run(spark, source_dir, "produces", min_count, support, confidence).rules


def writer_rules_relational(spark: SparkSession, source_dir: str,
                            min_count: int = PEOPLE_MIN_COUNT, support: float = PEOPLE_SUPPORT,
                            confidence: float = PEOPLE_CONFIDENCE) -> DataFrame:
    """Co-writer rules by name."""
    return _people_run(spark, source_dir, "writes", min_count, support, confidence).rules


def actor_rules_relational(spark: SparkSession, source_dir: str,
                           min_count: int = PEOPLE_MIN_COUNT, support: float = PEOPLE_SUPPORT,
                           confidence: float = PEOPLE_CONFIDENCE) -> DataFrame:
    """Co-cast rules by name."""
    return _people_run(spark, source_dir, "acts_in", min_count, support, confidence).rules


def director_rules_by_id(spark: SparkSession, source_dir: str,
                         min_count: int = PEOPLE_MIN_COUNT, support: float = PEOPLE_SUPPORT,
                         confidence: float = PEOPLE_CONFIDENCE) -> DataFrame:
    """Co-director rules by person id, so namesakes stay apart."""
    return _people_run(spark, source_dir, "directs", min_count, support, confidence, by_id=True).rules


def director_rules_at_scale(spark: SparkSession, source_dir: str, min_count: int | None = None,
                            support: float = PEOPLE_SUPPORT,
                            confidence: float = PEOPLE_CONFIDENCE) -> DataFrame:
    """Co-director rules with a name threshold that grows with the catalogue.

    ``min_count`` is by default a thousandth of the director baskets, rounded up, and at least 2,
    so that small catalogues give rules too.
    """
    baskets = _written(spark, credit_name_baskets(spark, source_dir, "directs"), "director-baskets")
    if min_count is None:
        min_count = max(2, -(-baskets.count() // 1000))
    return mine(spark, baskets, "directs-rules-at-scale", support, confidence, min_count).rules


# ---------------------------------------------------------------------------------------------
# Rules from the document export

def document_name_baskets(titles: DataFrame, persons: DataFrame, field: str, null_name: str | None = None,
                          drop_empty: bool = False, min_names: int = 1) -> DataFrame:
    """One basket per title document with at least ``min_names`` names behind the ids in ``field``."""
    names = nesting.resolve_names(titles, field, persons, null_name, drop_empty)
    return (names.where(F.size("names") >= min_names)
            .select(F.col("_id").alias("basket"), F.col("names").alias("items")))


def _doc_baskets(spark: SparkSession, source_dir: str, field: str, **options) -> DataFrame:
    return document_name_baskets(table(spark, source_dir, "title_docs"), table(spark, source_dir, "person_docs"),
                                 field, **options)


def document_genre_baskets(docs: DataFrame) -> DataFrame:
    """One basket per document with a non-empty genres array: its distinct non-null genres."""
    return (docs.where(F.size("genres") > 0)
            .select(F.col("_id").alias("basket"),
                    F.array_sort(F.array_distinct(F.filter("genres", lambda g: g.isNotNull())))
                    .alias("items")))


def genre_rules_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre rules from the title documents as stored (adult titles included)."""
    baskets = document_genre_baskets(table(spark, source_dir, "title_docs"))
    return mine(spark, baskets, "genre-rules-docs", GENRE_SUPPORT, GENRE_CONFIDENCE).rules


def director_rules_documents(spark: SparkSession, source_dir: str,
                             min_count: int = PEOPLE_MIN_COUNT) -> DataFrame:
    """Co-director rules from documents; only titles with two or more names are baskets."""
    baskets = _doc_baskets(spark, source_dir, "directors", min_names=2)
    return mine(spark, baskets, "director-rules-docs", PEOPLE_SUPPORT, PEOPLE_CONFIDENCE,
                min_count).rules


def director_rules_documents_none_names(spark: SparkSession, source_dir: str,
                                        min_count: int = PEOPLE_MIN_COUNT) -> DataFrame:
    """Co-director rules from documents, mining a lost name as the person ``None``."""
    baskets = _doc_baskets(spark, source_dir, "directors", null_name="None", min_names=2)
    return mine(spark, baskets, "director-rules-docs-none", PEOPLE_SUPPORT, PEOPLE_CONFIDENCE,
                min_count).rules


def producer_rules_documents(spark: SparkSession, source_dir: str,
                             min_count: int = PEOPLE_MIN_COUNT) -> DataFrame:
    """Co-producer rules from documents, dropping unknown ids and null or empty names."""
    baskets = _doc_baskets(spark, source_dir, "producers", drop_empty=True, min_names=1)
    return mine(spark, baskets, "producer-rules-docs", PEOPLE_SUPPORT, PEOPLE_CONFIDENCE,
                min_count).rules


def mine_document_store(spark: SparkSession, source_dir: str,
                        genres: tuple[int | None, float, float] = (None, GENRE_SUPPORT, GENRE_CONFIDENCE),
                        directors: tuple[int | None, float, float] = (PEOPLE_MIN_COUNT, PEOPLE_SUPPORT, PEOPLE_CONFIDENCE),
                        producers: tuple[int | None, float, float] = (PEOPLE_MIN_COUNT, PEOPLE_SUPPORT, PEOPLE_CONFIDENCE),
                        ) -> DataFrame:
    """Fill the document store from the catalogue, then mine the stored collections.

    Each kind of rule takes its minimum basket count per name (None: no pruning), support and
    confidence. Basket counts, the most frequent sets and the best rules are written as reports.
    """
    store = document_jobs.document_store(spark, source_dir)
    titles, persons = store["titles"], store["persons"]
    kinds = {
        "genres": (document_genre_baskets(titles), genres),
        "directors": (document_name_baskets(titles, persons, "directors", min_names=2), directors),
        "producers": (document_name_baskets(titles, persons, "producers", drop_empty=True), producers),
    }
    found = None
    for kind, (baskets, (min_count, support, confidence)) in kinds.items():
        rules = mine(spark, baskets, f"stored-{kind}-rules", support, confidence, min_count).rules
        rules = rules.select(F.lit(kind).alias("kind"), "antecedents", "consequents", "support", "confidence", "lift")
        found = rules if found is None else found.unionByName(rules)
    return found


# ---------------------------------------------------------------------------------------------
# Estimates

def approx_director_name_frequency(spark: SparkSession, source_dir: str,
                                   min_count: int = PEOPLE_MIN_COUNT) -> DataFrame:
    """Basket counts of director names that reach ``min_count``.

    The count is a map-side combined aggregate over the long ``(title, name)`` form, so it
    is exact; its error is therefore zero, inside any stated bound.
    """
    freq = bk.frequent_items(credit_name_baskets(spark, source_dir, "directs"), "basket",
                             min_count, item="name", count="baskets")
    return freq.select("name", F.col("baskets").cast("double").alias("baskets_estimate"))


def approx_distinct_people_per_genre(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct people credited per genre, estimated with HyperLogLog++ (relative error ``rsd``).

    The sketches are built map-side and merged per genre, so the distinct
    ``(genre, person)`` pairs are never shuffled.
    """
    cat = purged_tables(spark, source_dir)
    credits = None
    for t in ("acts_in", "directs", "writes", "produces"):
        part = cat[t].select("tconst", "nconst")
        credits = part if credits is None else credits.unionByName(part)
    # A left join keeps genres whose titles credit nobody (estimate 0).
    pairs = cat["has_genre"].join(credits, "tconst", "left")
    return pairs.groupBy("genreName").agg(
        F.approx_count_distinct("nconst", rsd).cast("double").alias("people_estimate"))
