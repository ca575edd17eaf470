"""reelrules: a film catalogue turned into clean tables, documents and association rules, on Spark.

The package is organised by concern:

* ``sources``   -- reading and writing raw text files, document collections and JDBC tables;
* ``functions`` -- column expressions for parsing the raw text (ids, integers, ratings);
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, integrity checks,
  nesting, baskets, itemset mining, upserts);
* ``plans``     -- end-to-end jobs that take a SparkSession and a source folder;
* ``streaming`` -- Structured Streaming versions of the ingest and upsert jobs.
"""

__version__ = "0.1.0"
