"""Jobs that turn the catalogue into document collections and read the document export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrules.operators import nesting, raw_documents, unnesting, validation
from reelrules.operators.catalog import run_concurrently
from reelrules.plans.common import loaded_tables, purged_tables, state_dir, table
from reelrules.session import new_run_dir
from reelrules.functions.parse import too_long
from reelrules.sources.documents import (
    DocumentCollection, export_json, resumable_load, scan_documents, write_checked,
)
from reelrules.sources.json_array import read_json_array
from reelrules.sources.raw import RAW_COLUMNS
from reelrules.sources.tables import built_once, literal_table


class DocumentError(RuntimeError):
    """Documents built from the catalogue break a collection rule."""


def _title_invalid(docs: DataFrame):
    # A null original title is left out of the stored document, which the rules allow.
    cols = [c for c in docs.columns if c != "originalTitle"]
    return validation.title_document_invalid(cols) | too_long(F.col("originalTitle"), 500)


def _person_invalid(docs: DataFrame):
    # A null name is left out of the stored document, which the rules allow.
    cols = [c for c in docs.columns if c != "primaryName"]
    return validation.person_document_invalid(cols) | too_long(F.col("primaryName"), 255)


def person_document_set(spark: SparkSession, source_dir: str, null_name: str | None = None) -> DataFrame:
    return nesting.person_documents(loaded_tables(spark, source_dir)["person"], null_name)


def title_document_set(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = purged_tables(spark, source_dir)
    return nesting.title_documents(cat["title"], cat["has_genre"],
                                   {t: cat[t] for t in nesting.PEOPLE_FIELDS})


def rating_document_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return nesting.rating_documents(purged_tables(spark, source_dir)["rating"])


CATALOG_INPUTS = {"persons": ["name_basics"], "titles": [t for t in RAW_COLUMNS if t != "title_ratings"],
                  "ratings": ["title_ratings", "title_basics"]}


def _store(spark: SparkSession, source_dir: str, docs: DataFrame, invalid, name: str, source: DataFrame,
           collection: str | None = None) -> DataFrame:
    """The named collection of documents made from ``source``, one document a row.

    Documents are validated and counted in the pass that writes them. The collection is published
    only if none breaks a rule and none is lost; until then, and after a failure, readers keep the one
    before. Over the same input a rerun finds it and writes nothing.
    """
    def build(folder: str) -> None:
        expected = source.count()
        got = write_checked(docs, invalid, DocumentCollection(spark, f"{folder}/documents"))
        if got["invalid"]:
            raise DocumentError(f"{name}: {got['invalid']} documents break a rule")
        if got["rows"] != expected:
            raise DocumentError(f"{name}: {got['rows']} documents written, {expected} rows read")
        if name == "titles":
            export_json(spark.read.parquet(f"{folder}/documents"), f"{folder}/json")

    home = state_dir(spark, source_dir, f"documents/{collection or name}", CATALOG_INPUTS[name])
    return DocumentCollection(spark, f"{built_once(spark, home, build)}/documents").read()


def person_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person documents keyed by the 64-bit person id, null names left null."""
    docs = person_document_set(spark, source_dir)
    return _store(spark, source_dir, docs, _person_invalid(docs), "persons", loaded_tables(spark, source_dir)["person"])


def person_documents_none_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person documents with a lost (null) name stored as the text ``None``."""
    docs = person_document_set(spark, source_dir, null_name="None")
    return _store(spark, source_dir, docs, _person_invalid(docs), "persons", loaded_tables(spark, source_dir)["person"],
                  "persons-none-names")


def title_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nested document per published title; also exported as JSON with nulls kept."""
    docs = title_document_set(spark, source_dir)
    return _store(spark, source_dir, docs, _title_invalid(docs), "titles", purged_tables(spark, source_dir)["title"])


def rating_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One rating document per published rating, keyed by the title id."""
    docs = rating_document_set(spark, source_dir)
    return _store(spark, source_dir, docs, validation.rating_document_invalid(), "ratings",
                  purged_tables(spark, source_dir)["rating"])


def document_store(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The persons, titles and ratings collections of the catalogue, filled where they are not yet."""
    return {"persons": person_documents(spark, source_dir), "titles": title_documents(spark, source_dir),
            "ratings": rating_documents(spark, source_dir)}


def load_document_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill the persons, titles and ratings collections and report their sizes."""
    sizes = [(name, stored.count()) for name, stored in document_store(spark, source_dir).items()]
    return literal_table(spark, sizes, "collection string, documents bigint")


def scan_titles_with_producers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title documents crediting at least one producer: id and producers as stored."""
    return scan_documents(spark, f"{source_dir.rstrip('/')}/title_docs.parquet",
                          where=F.size("producers") > 0, fields=["_id", "producers"])


def append_title_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append valid title documents to a collection; quarantine the others with their violations.

    An export is appended once: a rerun finds its documents in place.
    """
    def build(folder: str) -> None:
        docs = table(spark, source_dir, "title_docs")
        valid, invalid = validation.split_valid(docs, validation.validate_title_documents(docs))
        invalid.write.parquet(f"{folder}/quarantine")
        DocumentCollection(spark, f"{folder}/documents").append(valid.select(nesting.TITLE_DOC_COLUMNS))

    home = state_dir(spark, source_dir, "documents/exported-titles", ["title_docs"])
    return DocumentCollection(spark, f"{built_once(spark, home, build)}/documents").read()


def load_raw_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load ``titles.json``, ``persons.json`` and ``ratings.json`` (an object a line) into their collections.

    Returns every broken rule: ``collection``, ``_id``, ``field``, ``rule``. Documents that break none are
    appended to their collection; the others stay in quarantine, as given. Over the same files a rerun finds
    what is stored.
    """
    def build(folder: str) -> None:
        for name, fields in raw_documents.COLLECTIONS.items():
            found = raw_documents.check_documents(spark.read.text(f"{source_dir}/{name}.json"), fields)
            # One pass parses and checks; both tables are then cut from its result. Only broken documents stay as given.
            found.withColumn("text", F.when(F.size("broken") > 0, F.col("text"))).write.parquet(f"{folder}/checked/{name}")
            found = spark.read.parquet(f"{folder}/checked/{name}")
            DocumentCollection(spark, f"{folder}/{name}").append(found.where(F.size("broken") == 0).select("document.*"))
            found.where(F.size("broken") > 0).select(F.lit(name).alias("collection"), "_id", "text", "broken") \
                .write.mode("append").parquet(f"{folder}/quarantine")

    home = state_dir(spark, source_dir, "documents/raw", list(raw_documents.COLLECTIONS))
    quarantine = spark.read.parquet(f"{built_once(spark, home, build)}/quarantine")
    return quarantine.select("collection", "_id", F.explode("broken").alias("b")).select("collection", "_id", "b.field", "b.rule").distinct()


def import_title_documents_json(spark: SparkSession, file: str) -> DataFrame:
    """Read an exported JSON array of title documents back into a titles collection, all executors on one file."""
    titles = DocumentCollection(spark, f"{new_run_dir(spark, 'imported-titles')}/titles")
    schema = table_schema(raw_documents.COLLECTIONS["titles"])
    read = write_checked(read_json_array(spark, file, schema), F.lit(False), titles)["rows"]
    if (stored := titles.read(schema).count()) != read:
        raise DocumentError(f"titles: {stored} documents stored, {read} read")
    return titles.read(schema)


def table_schema(fields: dict[str, raw_documents.Field]) -> StructType:
    return StructType.fromDDL(", ".join(f"`{name}` {field.type}" for name, field in fields.items()))


def export_title_documents_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title documents as JSON text with null fields kept; also written as JSON Lines."""
    docs = table(spark, source_dir, "title_docs").select(nesting.TITLE_DOC_COLUMNS)
    export_json(docs, new_run_dir(spark, "titles-json"))
    return nesting.document_json(docs)


def resumable_document_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load valid title documents chunk by chunk; copies per stored id.

    Progress lasts: after a stop, calling the job again loads only the chunks that are missing.
    """
    docs = table(spark, source_dir, "title_docs")
    valid, _ = validation.split_valid(docs, validation.validate_title_documents(docs))
    run = state_dir(spark, source_dir, "documents/resumable-titles", ["title_docs"])
    resumable_load(valid.select(nesting.TITLE_DOC_COLUMNS), f"{run}/collection", f"{run}/progress")
    stored = spark.read.parquet(f"{run}/collection")
    return stored.groupBy("_id").agg(F.count(F.lit(1)).alias("copies"))


def resolve_director_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each title document's director ids replaced by the distinct names of those people."""
    return nesting.resolve_names(table(spark, source_dir, "title_docs"), "directors",
                                 table(spark, source_dir, "person_docs"))


def director_id_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person id used as a director, with the number of documents naming it."""
    docs = table(spark, source_dir, "title_docs")
    ids = docs.select("_id", F.explode(F.array_distinct("directors")).alias("director_id"))
    return (ids.where("director_id IS NOT NULL")
            .groupBy("director_id").agg(F.count(F.lit(1)).alias("titles")))


def catalog_from_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn title and person documents back into tables; rejected rows, and those held after the adult purge."""
    run = new_run_dir(spark, "tables-from-documents")
    docs = [table(spark, source_dir, name) for name in ("title_docs", "person_docs")]
    loaded = unnesting.tables_from_documents(docs[0].select(nesting.TITLE_DOC_COLUMNS), docs[1], f"{run}/loaded")
    purged = unnesting.purged_documents(loaded, f"{run}/purged")
    sizes = run_concurrently({t: lambda t=t: purged[t].count() for t in unnesting.DOCUMENT_TABLES})
    rejected = unnesting.rejected_rows(loaded).groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected"))
    rows = literal_table(spark, list(sizes.items()), "table_name string, rows bigint")
    return rows.join(rejected, "table_name", "left").select("table_name", F.coalesce("rejected", F.lit(0)).alias("rejected"), "rows")
