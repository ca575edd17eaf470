"""SQL stating the expected result of each job, written for DuckDB over the raw tables
registered as views under their own names (``name_basics``, ``title_basics``, ...).

Each statement restates a job's result independently of the Spark code, so tests can run
both and compare. ``CATALOG`` is a chain of common table expressions that builds the nine
catalogue tables before and after the adult purge; job statements append to it.
"""

from __future__ import annotations

from reelrules.functions.parse import STANDARD_GENRES

_GENRE_LIST = "[" + ", ".join(f"'{g}'" for g in STANDARD_GENRES) + "]"


def _tt(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, 'tt[0-9]+') THEN TRY_CAST(substr({c}, 3) AS INTEGER) END"


def _nm(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, 'nm[0-9]+') THEN TRY_CAST(substr({c}, 3) AS INTEGER) END"


def _uint(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _rating(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN round(TRY_CAST({c} AS DECIMAL(38,18)), 1) END")


_REPAIR = """
t_raw AS (SELECT DISTINCT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear,
                 endYear, runtimeMinutes, genres FROM title_basics),
t_fix AS (SELECT *, coalesce(genres IS NULL AND primaryTitle IS NOT NULL
                             AND len(string_split(primaryTitle, chr(9))) = 2, false) AS fused
          FROM t_raw),
t_rep AS (
  SELECT tconst AS raw_tconst, titleType AS raw_titleType, primaryTitle AS raw_primaryTitle,
         originalTitle AS raw_originalTitle, isAdult AS raw_isAdult, startYear AS raw_startYear,
         endYear AS raw_endYear, runtimeMinutes AS raw_runtimeMinutes, genres AS raw_genres, fused,
         titleType AS r_titleType,
         CASE WHEN fused THEN split_part(primaryTitle, chr(9), 1) ELSE primaryTitle END AS r_primaryTitle,
         CASE WHEN fused THEN split_part(primaryTitle, chr(9), 2) ELSE originalTitle END AS r_originalTitle,
         CASE WHEN fused THEN originalTitle ELSE isAdult END AS r_isAdult,
         CASE WHEN fused THEN isAdult ELSE startYear END AS r_startYear,
         CASE WHEN fused THEN startYear ELSE endYear END AS r_endYear,
         CASE WHEN fused THEN endYear ELSE runtimeMinutes END AS r_runtimeMinutes,
         CASE WHEN fused THEN runtimeMinutes ELSE genres END AS r_genres
  FROM t_fix),
t_all AS (
  SELECT b.tconst, b.titleType,
         CASE WHEN f THEN split_part(b.primaryTitle, chr(9), 1) ELSE b.primaryTitle END AS primaryTitle,
         CASE WHEN f THEN split_part(b.primaryTitle, chr(9), 2) ELSE b.originalTitle END AS originalTitle,
         CASE WHEN f THEN b.originalTitle ELSE b.isAdult END AS isAdult,
         CASE WHEN f THEN b.isAdult ELSE b.startYear END AS startYear,
         CASE WHEN f THEN b.startYear ELSE b.endYear END AS endYear,
         CASE WHEN f THEN b.endYear ELSE b.runtimeMinutes END AS runtimeMinutes,
         CASE WHEN f THEN b.runtimeMinutes ELSE b.genres END AS genres
  FROM (SELECT *, coalesce(genres IS NULL AND primaryTitle IS NOT NULL
                           AND len(string_split(primaryTitle, chr(9))) = 2, false) AS f
        FROM title_basics) b)"""

CATALOG = f"""WITH RECURSIVE {_REPAIR},
t_typed AS (
  SELECT *, {_tt('raw_tconst')} AS tconst,
         nullif(r_titleType, '\\N') AS titleType, nullif(r_primaryTitle, '\\N') AS primaryTitle,
         nullif(r_originalTitle, '\\N') AS originalTitle, nullif(r_isAdult, '\\N') AS adult_text,
         nullif(r_startYear, '\\N') AS sy_text, nullif(r_endYear, '\\N') AS ey_text,
         nullif(r_runtimeMinutes, '\\N') AS rt_text, nullif(r_genres, '\\N') AS genres_text
  FROM t_rep),
t_parsed AS (
  SELECT *, CASE adult_text WHEN '1' THEN true WHEN '0' THEN false END AS isAdult,
         {_uint('sy_text')} AS startYear, {_uint('ey_text')} AS endYear,
         {_uint('rt_text')} AS runtimeMinutes,
         coalesce(CAST(tconst AS VARCHAR), raw_tconst) AS k
  FROM t_typed),
t_flags AS (
  SELECT *, r_genres IS NULL AS f_unrepairable,
         (tconst IS NULL OR (adult_text IS NOT NULL AND isAdult IS NULL)
          OR (sy_text IS NOT NULL AND startYear IS NULL) OR (ey_text IS NOT NULL AND endYear IS NULL)
          OR (rt_text IS NOT NULL AND runtimeMinutes IS NULL)) AS f_bad_type,
         (titleType IS NULL OR primaryTitle IS NULL OR adult_text IS NULL) AS f_missing,
         (coalesce(length(titleType) > 50, false) OR coalesce(length(primaryTitle) > 500, false)
          OR coalesce(length(originalTitle) > 500, false)) AS f_too_long,
         CASE WHEN k IS NULL THEN false ELSE count(*) OVER (PARTITION BY k) > 1 END AS f_repeated
  FROM t_parsed),
title_ok AS (SELECT * FROM t_flags
             WHERE NOT (f_unrepairable OR f_bad_type OR f_missing OR f_too_long OR f_repeated)),
title_t AS (SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
                   runtimeMinutes FROM title_ok),
p_raw AS (SELECT DISTINCT * FROM name_basics),
p_typed AS (
  SELECT nconst AS raw_nconst, {_nm('nconst')} AS nconst, nullif(primaryName, '\\N') AS primaryName,
         primaryName AS raw_name, birthYear AS raw_birth, deathYear AS raw_death, primaryProfession, knownForTitles,
         nullif(birthYear, '\\N') AS by_text, nullif(deathYear, '\\N') AS dy_text
  FROM p_raw),
p_parsed AS (SELECT *, {_int('by_text')} AS birthYear, {_int('dy_text')} AS deathYear,
                    coalesce(CAST(nconst AS VARCHAR), raw_nconst) AS k FROM p_typed),
p_flags AS (
  SELECT *, (nconst IS NULL OR (by_text IS NOT NULL AND birthYear IS NULL)
             OR (dy_text IS NOT NULL AND deathYear IS NULL)) AS f_bad,
         coalesce(length(primaryName) > 255, false) AS f_long,
         CASE WHEN k IS NULL THEN false ELSE count(*) OVER (PARTITION BY k) > 1 END AS f_repeated
  FROM p_parsed),
person_t AS (SELECT nconst, primaryName, birthYear, deathYear FROM p_flags
             WHERE NOT (f_bad OR f_long OR f_repeated)),
r_raw AS (SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings),
r_typed AS (
  SELECT tconst AS raw_tconst, averageRating AS raw_averageRating, numVotes AS raw_numVotes,
         {_tt('tconst')} AS tconst, {_rating("nullif(averageRating, '\\N')")} AS rating,
         {_int("nullif(numVotes, '\\N')")} AS numVotes
  FROM r_raw),
r_flags AS (
  SELECT *, (tconst IS NULL OR rating IS NULL OR abs(rating) >= 100 OR numVotes IS NULL
             OR rating < 0 OR rating > 10 OR numVotes < 0) AS f_bad,
         coalesce(CAST(tconst AS VARCHAR), raw_tconst) AS k
  FROM r_typed),
r_flags2 AS (SELECT *, NOT f_bad AND count(*) FILTER (WHERE NOT f_bad) OVER (PARTITION BY k) > 1 AS f_repeated
             FROM r_flags),
rating_cand AS (SELECT tconst, CAST(rating AS DECIMAL(3,1)) AS averageRating, numVotes
                FROM r_flags2 WHERE NOT (f_bad OR f_repeated)),
rating_t AS (SELECT * FROM rating_cand WHERE tconst IN (SELECT tconst FROM title_t)),
genre_t AS (SELECT unnest({_GENRE_LIST}) AS genreName),
genre_pieces AS (SELECT DISTINCT tconst, genreName FROM
                   (SELECT tconst, unnest(string_split(genres_text, ',')) AS genreName
                    FROM title_ok WHERE genres_text IS NOT NULL)),
has_genre_t AS (SELECT * FROM genre_pieces WHERE genreName IN (SELECT genreName FROM genre_t)),
credit_raw AS (
  SELECT 'directs' AS tbl, tconst, unnest(string_split(directors, ',')) AS nconst
    FROM title_crew WHERE directors IS NOT NULL AND directors <> '\\N'
  UNION ALL
  SELECT 'writes' AS tbl, tconst, unnest(string_split(writers, ',')) AS nconst
    FROM title_crew WHERE writers IS NOT NULL AND writers <> '\\N'
  UNION ALL
  SELECT CASE category WHEN 'director' THEN 'directs' WHEN 'writer' THEN 'writes'
                       WHEN 'producer' THEN 'produces' ELSE 'acts_in' END AS tbl, tconst, nconst
    FROM title_principals WHERE category IN ('director', 'writer', 'producer', 'actor', 'actress')),
credit_cand AS (SELECT DISTINCT tbl, {_tt('tconst')} AS tconst, {_nm('nconst')} AS nconst FROM credit_raw),
credit_parsed AS (SELECT * FROM credit_cand WHERE tconst IS NOT NULL AND nconst IS NOT NULL),
credit_t AS (SELECT * FROM credit_parsed WHERE tconst IN (SELECT tconst FROM title_t)
                                           AND nconst IN (SELECT nconst FROM person_t)),
adult AS (SELECT tconst FROM title_t WHERE isAdult),
title_p AS (SELECT * FROM title_t WHERE NOT isAdult),
rating_p AS (SELECT * FROM rating_t WHERE tconst NOT IN (SELECT tconst FROM adult)),
has_genre_p AS (SELECT * FROM has_genre_t WHERE tconst NOT IN (SELECT tconst FROM adult)),
credit_p AS (SELECT * FROM credit_t WHERE tconst NOT IN (SELECT tconst FROM adult)),
named_p AS (SELECT c.tbl, c.tconst, c.nconst, p.primaryName FROM credit_p c JOIN person_t p USING (nconst))
"""


def _name_baskets(tbl: str) -> str:
    return (f"SELECT tconst AS basket, list_sort(list(DISTINCT primaryName)) AS items FROM named_p "
            f"WHERE tbl = '{tbl}' AND primaryName IS NOT NULL GROUP BY tconst")


def _pruned(baskets: str, min_count: int | str = 500, min_size: int = 2) -> str:
    return f"""
  b_in AS ({baskets}),
  b_long AS (SELECT basket, unnest(items) AS item FROM b_in),
  b_freq AS (SELECT item FROM b_long GROUP BY item HAVING count(*) >= {min_count}),
  b AS (SELECT basket, list_sort(list(item)) AS items FROM b_long WHERE item IN (SELECT item FROM b_freq)
        GROUP BY basket HAVING count(*) >= {min_size})"""


def _mining(baskets_ctes: str, min_support: str, min_confidence: str) -> str:
    """CTEs ``itemsets`` and ``rules`` over CTE ``b(basket, items)``.

    Itemsets are counted by extending each basket's subsets with larger items only, so
    every subset of every basket is produced exactly once.
    """
    return f""", {baskets_ctes},
  n AS (SELECT count(*) AS n FROM b),
  thr AS (SELECT CAST(ceil(n * {min_support}) AS BIGINT) AS t FROM n),
  b_items AS (SELECT basket, unnest(items) AS item FROM b),
  subsets(basket, items, last) AS (
    SELECT basket, [item], item FROM b_items
    UNION ALL
    SELECT s.basket, list_append(s.items, i.item), i.item
    FROM subsets s JOIN b_items i ON s.basket = i.basket AND i.item > s.last),
  itemsets AS (
    SELECT items, count(*) AS freq, count(*) / (SELECT n FROM n) AS support FROM subsets
    GROUP BY items HAVING count(*) >= greatest((SELECT t FROM thr), 1)),
  splits AS (
    SELECT a.items AS antecedents, list_filter(i.items, lambda x: NOT list_contains(a.items, x)) AS consequents,
           i.freq, a.freq AS freq_a
    FROM itemsets i JOIN itemsets a
      ON len(a.items) < len(i.items) AND list_has_all(i.items, a.items)),
  rules AS (
    SELECT s.antecedents, s.consequents, s.freq / (SELECT n FROM n) AS support,
           s.freq / s.freq_a AS confidence,
           (CAST(s.freq AS DOUBLE) * CAST((SELECT n FROM n) AS DOUBLE))
             / (CAST(s.freq_a AS DOUBLE) * CAST(c.freq AS DOUBLE)) AS lift
    FROM splits s JOIN itemsets c ON c.items = s.consequents
    WHERE s.freq >= {min_confidence} * s.freq_a)
"""


_GENRE_BASKETS = ("SELECT tconst AS basket, list_sort(list(DISTINCT genreName)) AS items "
                  "FROM has_genre_p GROUP BY tconst")
_GENRE_MINING = CATALOG + _mining(f"b AS ({_GENRE_BASKETS})", "0.01", "0.5")


def _people_mining(tbl: str, min_count: int | str = 500) -> str:
    return CATALOG + _mining(_pruned(_name_baskets(tbl), min_count).lstrip().rstrip(), "0.001", "0.3")


def _ranked_rules(mining: str, k: int = 10) -> str:
    return mining + f"""SELECT CAST(row_number() OVER (ORDER BY confidence DESC, lift DESC, antecedents, consequents) AS INTEGER) AS rank,
  antecedents, consequents, support, confidence, lift FROM rules
ORDER BY confidence DESC, lift DESC, antecedents, consequents LIMIT {k}"""


def _doc_names(field: str, null_name: str | None = None, drop_empty: bool = False) -> str:
    name = f"coalesce(p.primaryName, '{null_name}')" if null_name else "p.primaryName"
    empty = " AND p.primaryName <> ''" if drop_empty else ""
    return f"""
  holders AS (SELECT _id, {field} AS ids FROM title_docs WHERE len({field}) > 0),
  held AS (SELECT DISTINCT _id, unnest(ids) AS person FROM holders),
  resolved AS (SELECT h._id, {name} AS name FROM held h JOIN person_docs p ON p._id = h.person
               WHERE {name} IS NOT NULL{empty}),
  names AS (SELECT h._id, coalesce((SELECT list_sort(list(DISTINCT r.name)) FROM resolved r
                                    WHERE r._id = h._id), []) AS names FROM holders h)"""


def _doc_people_mining(field: str, min_names: int, null_name: str | None = None,
                       drop_empty: bool = False) -> str:
    baskets = f"SELECT _id AS basket, names AS items FROM names WHERE len(names) >= {min_names}"
    return ("WITH RECURSIVE " + _doc_names(field, null_name, drop_empty).strip() + ","
            + _pruned(baskets) + _mining_tail("0.001", "0.3"))


def _mining_tail(min_support: str, min_confidence: str) -> str:
    # _mining() starts with ", <baskets>"; here the baskets are already defined.
    return _mining("__B__", min_support, min_confidence).replace(", __B__,", ",", 1)


_CREDIT_LABELS = {"directs": "directs", "writes": "writes", "produces": "produces", "acts_in": "acts_in"}

QUERIES: dict[str, str] = {
    "clean_person": CATALOG + "SELECT * FROM person_t",
    "clean_title": CATALOG + "SELECT * FROM title_t",
    "build_has_genre": CATALOG + "SELECT tconst, genreName FROM has_genre_t",
    "clean_rating": CATALOG + "SELECT * FROM rating_t",
    **{f"build_{t}": CATALOG + f"SELECT tconst, nconst FROM credit_t WHERE tbl = '{t}'"
       for t in _CREDIT_LABELS},
    "load_catalog": CATALOG + """SELECT * FROM (VALUES
        ('person', (SELECT count(*) FROM person_t)), ('title', (SELECT count(*) FROM title_p)),
        ('genre', (SELECT count(*) FROM genre_t)), ('rating', (SELECT count(*) FROM rating_p)),
        ('has_genre', (SELECT count(*) FROM has_genre_p)),
        ('directs', (SELECT count(*) FROM credit_p WHERE tbl = 'directs')),
        ('writes', (SELECT count(*) FROM credit_p WHERE tbl = 'writes')),
        ('produces', (SELECT count(*) FROM credit_p WHERE tbl = 'produces')),
        ('acts_in', (SELECT count(*) FROM credit_p WHERE tbl = 'acts_in'))) v(table_name, rows)""",
    "purge_adult_titles": CATALOG + """SELECT * FROM (VALUES
        ('person', 0), ('genre', 0),
        ('title', (SELECT count(*) FROM title_t) - (SELECT count(*) FROM title_p)),
        ('rating', (SELECT count(*) FROM rating_t) - (SELECT count(*) FROM rating_p)),
        ('has_genre', (SELECT count(*) FROM has_genre_t) - (SELECT count(*) FROM has_genre_p)),
        ('directs', (SELECT count(*) FROM credit_t WHERE tbl = 'directs') - (SELECT count(*) FROM credit_p WHERE tbl = 'directs')),
        ('writes', (SELECT count(*) FROM credit_t WHERE tbl = 'writes') - (SELECT count(*) FROM credit_p WHERE tbl = 'writes')),
        ('produces', (SELECT count(*) FROM credit_t WHERE tbl = 'produces') - (SELECT count(*) FROM credit_p WHERE tbl = 'produces')),
        ('acts_in', (SELECT count(*) FROM credit_t WHERE tbl = 'acts_in') - (SELECT count(*) FROM credit_p WHERE tbl = 'acts_in'))
        ) v(table_name, rows_removed)""",
    "title_quarantine": CATALOG + """SELECT raw_tconst AS tconst, raw_titleType AS titleType,
        raw_primaryTitle AS primaryTitle, raw_originalTitle AS originalTitle, raw_isAdult AS isAdult,
        raw_startYear AS startYear, raw_endYear AS endYear, raw_runtimeMinutes AS runtimeMinutes,
        raw_genres AS genres, reason
      FROM t_flags, (VALUES ('unrepairable'), ('bad_type'), ('missing_required'), ('too_long'),
                            ('repeated_key')) r(reason)
      WHERE (reason = 'unrepairable' AND f_unrepairable) OR (reason = 'bad_type' AND f_bad_type)
         OR (reason = 'missing_required' AND f_missing) OR (reason = 'too_long' AND f_too_long)
         OR (reason = 'repeated_key' AND f_repeated)""",
    "repair_shifted_title_rows": "WITH " + _REPAIR + """
      SELECT raw_tconst AS tconst, r_titleType AS titleType, r_primaryTitle AS primaryTitle,
             r_originalTitle AS originalTitle, r_isAdult AS isAdult, r_startYear AS startYear,
             r_endYear AS endYear, r_runtimeMinutes AS runtimeMinutes, r_genres AS genres,
             CASE WHEN fused THEN 'repaired' ELSE 'rejected' END AS status
      FROM t_rep WHERE raw_genres IS NULL""",
    "primary_key_violations": """
      SELECT 'name_basics' AS table_name, nconst AS key, count(*) AS rows FROM name_basics
        WHERE nconst IS NOT NULL GROUP BY nconst HAVING count(*) > 1
      UNION ALL SELECT 'title_basics', tconst, count(*) FROM title_basics
        WHERE tconst IS NOT NULL GROUP BY tconst HAVING count(*) > 1
      UNION ALL SELECT 'title_ratings', tconst, count(*) FROM title_ratings
        WHERE tconst IS NOT NULL GROUP BY tconst HAVING count(*) > 1
      UNION ALL SELECT 'title_crew', tconst, count(*) FROM title_crew
        WHERE tconst IS NOT NULL GROUP BY tconst HAVING count(*) > 1""",
    "not_null_violations": "WITH " + _REPAIR + """
      SELECT DISTINCT table_name, key, column_name FROM (
        SELECT 'title_basics' AS table_name, tconst AS key, 'titleType' AS column_name FROM t_all WHERE nullif(titleType, '\\N') IS NULL
        UNION ALL SELECT 'title_basics', tconst, 'primaryTitle' FROM t_all WHERE nullif(primaryTitle, '\\N') IS NULL
        UNION ALL SELECT 'title_basics', tconst, 'isAdult' FROM t_all WHERE nullif(isAdult, '\\N') IS NULL
        UNION ALL SELECT 'title_ratings', tconst, 'averageRating' FROM title_ratings WHERE nullif(averageRating, '\\N') IS NULL
        UNION ALL SELECT 'title_ratings', tconst, 'numVotes' FROM title_ratings WHERE nullif(numVotes, '\\N') IS NULL)""",
    "rating_range_violations": f"""
      SELECT DISTINCT tconst, rule, value FROM (
        SELECT tconst, 'rating_range' AS rule, averageRating AS value FROM title_ratings
          WHERE {_rating('averageRating')} < 0 OR {_rating('averageRating')} > 10
        UNION ALL SELECT tconst, 'votes_nonnegative', numVotes FROM title_ratings
          WHERE {_int('numVotes')} < 0)""",
    "type_length_violations": "WITH " + _REPAIR + f""",
      v AS (
        SELECT 'name_basics' AS table_name, nconst AS key, 'nconst' AS column_name, nconst AS value,
               NOT regexp_full_match(nconst, 'nm[0-9]+') AS bad FROM name_basics
        UNION ALL SELECT 'name_basics', nconst, 'birthYear', birthYear, {_int('birthYear')} IS NULL FROM name_basics
        UNION ALL SELECT 'name_basics', nconst, 'deathYear', deathYear, {_int('deathYear')} IS NULL FROM name_basics
        UNION ALL SELECT 'name_basics', nconst, 'primaryName', primaryName, length(primaryName) > 255 FROM name_basics
        UNION ALL SELECT 'title_basics', tconst, 'tconst', tconst, NOT regexp_full_match(tconst, 'tt[0-9]+') FROM t_all
        UNION ALL SELECT 'title_basics', tconst, 'isAdult', isAdult, isAdult NOT IN ('0', '1') FROM t_all
        UNION ALL SELECT 'title_basics', tconst, 'startYear', startYear, {_int('startYear')} IS NULL FROM t_all
        UNION ALL SELECT 'title_basics', tconst, 'endYear', endYear, {_int('endYear')} IS NULL FROM t_all
        UNION ALL SELECT 'title_basics', tconst, 'runtimeMinutes', runtimeMinutes, {_int('runtimeMinutes')} IS NULL FROM t_all
        UNION ALL SELECT 'title_basics', tconst, 'titleType', titleType, length(titleType) > 50 FROM t_all
        UNION ALL SELECT 'title_basics', tconst, 'primaryTitle', primaryTitle, length(primaryTitle) > 500 FROM t_all
        UNION ALL SELECT 'title_basics', tconst, 'originalTitle', originalTitle, length(originalTitle) > 500 FROM t_all
        UNION ALL SELECT 'title_ratings', tconst, 'tconst', tconst, NOT regexp_full_match(tconst, 'tt[0-9]+') FROM title_ratings
        UNION ALL SELECT 'title_ratings', tconst, 'numVotes', numVotes, {_int('numVotes')} IS NULL FROM title_ratings
        UNION ALL SELECT 'title_ratings', tconst, 'averageRating', averageRating,
          NOT coalesce(abs({_rating('averageRating')}) < 100, false) FROM title_ratings)
      SELECT DISTINCT table_name, key, column_name, value FROM v
      WHERE value IS NOT NULL AND value <> '\\N' AND coalesce(bad, true)""",
    "foreign_key_violations": CATALOG + """
      SELECT DISTINCT child_table, tconst, parent_table, value FROM (
        SELECT 'rating' AS child_table, tconst, 'title' AS parent_table, CAST(tconst AS VARCHAR) AS value
          FROM r_flags WHERE NOT f_bad AND tconst NOT IN (SELECT tconst FROM title_t)
        UNION ALL SELECT 'has_genre', tconst, 'genre', genreName FROM genre_pieces
          WHERE genreName NOT IN (SELECT genreName FROM genre_t)
        UNION ALL SELECT tbl, tconst, 'title', CAST(tconst AS VARCHAR) FROM credit_parsed
          WHERE tconst NOT IN (SELECT tconst FROM title_t)
        UNION ALL SELECT tbl, tconst, 'person', CAST(nconst AS VARCHAR) FROM credit_parsed
          WHERE nconst NOT IN (SELECT nconst FROM person_t))""",
    "load_reconciliation": CATALOG + """,
      pieces AS (SELECT DISTINCT tconst, g FROM (SELECT tconst, unnest(string_split(genres, ',')) AS g
                 FROM (SELECT DISTINCT * FROM t_all) WHERE genres IS NOT NULL AND genres <> '\\N')),
      raw_pairs AS (SELECT DISTINCT tbl, tconst, nconst FROM credit_raw)
      SELECT table_name, rows_in, rows_out, rows_in - rows_out AS rows_dropped FROM (VALUES
        ('person', (SELECT count(*) FROM (SELECT DISTINCT * FROM name_basics)), (SELECT count(*) FROM person_t)),
        ('title', (SELECT count(*) FROM (SELECT DISTINCT * FROM t_all)), (SELECT count(*) FROM title_t)),
        ('rating', (SELECT count(*) FROM (SELECT DISTINCT * FROM title_ratings)), (SELECT count(*) FROM rating_t)),
        ('has_genre', (SELECT count(*) FROM pieces), (SELECT count(*) FROM has_genre_t)),
        ('directs', (SELECT count(*) FROM raw_pairs WHERE tbl = 'directs'), (SELECT count(*) FROM credit_t WHERE tbl = 'directs')),
        ('writes', (SELECT count(*) FROM raw_pairs WHERE tbl = 'writes'), (SELECT count(*) FROM credit_t WHERE tbl = 'writes')),
        ('produces', (SELECT count(*) FROM raw_pairs WHERE tbl = 'produces'), (SELECT count(*) FROM credit_t WHERE tbl = 'produces')),
        ('acts_in', (SELECT count(*) FROM raw_pairs WHERE tbl = 'acts_in'), (SELECT count(*) FROM credit_t WHERE tbl = 'acts_in'))
      ) v(table_name, rows_in, rows_out)""",
    "raw_row_counts": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in
        ["name_basics", "title_basics", "title_ratings", "title_principals", "title_crew",
         "rating_updates", "title_docs", "person_docs"]),
    "title_flag_domain": "WITH " + _REPAIR + " SELECT isAdult AS value, count(*) AS rows FROM t_all GROUP BY isAdult",
    "genre_vocabulary": "WITH " + _REPAIR + f""",
      pieces AS (SELECT DISTINCT tconst, g FROM (SELECT tconst, unnest(string_split(genres, ',')) AS g
                 FROM t_all WHERE genres IS NOT NULL AND genres <> '\\N'))
      SELECT g AS genreName, count(*) AS titles, list_contains({_GENRE_LIST}, g) AS standard
      FROM pieces GROUP BY g""",
    "namesake_names": """SELECT primaryName, count(DISTINCT nconst) AS people FROM name_basics
      WHERE primaryName IS NOT NULL AND primaryName <> '\\N' GROUP BY primaryName HAVING count(DISTINCT nconst) > 1""",
    "duplicate_credit_pairs": CATALOG + """SELECT tbl AS credit_table, tconst, nconst, count(*) AS copies
      FROM credit_raw GROUP BY tbl, tconst, nconst HAVING count(*) > 1""",
    "genre_baskets": CATALOG + "SELECT tconst, list_sort(list(DISTINCT genreName)) AS items FROM has_genre_p GROUP BY tconst",
    "director_baskets": CATALOG + """SELECT tconst, list_sort(list(DISTINCT primaryName)) AS items FROM named_p
      WHERE tbl = 'directs' AND primaryName IS NOT NULL GROUP BY tconst""",
    "director_name_frequency": CATALOG + """SELECT primaryName AS name, count(DISTINCT tconst) AS baskets FROM named_p
      WHERE tbl = 'directs' AND primaryName IS NOT NULL GROUP BY primaryName""",
    "frequent_director_names": CATALOG + """SELECT primaryName AS name, count(DISTINCT tconst) AS baskets FROM named_p
      WHERE tbl = 'directs' AND primaryName IS NOT NULL GROUP BY primaryName HAVING count(DISTINCT tconst) >= 500""",
    "prune_director_baskets": CATALOG + "," + _pruned(_name_baskets("directs")) + " SELECT basket AS tconst, items FROM b",
    "genre_one_hot": CATALOG + """, gb AS (SELECT tconst, list_sort(list(DISTINCT genreName)) AS items FROM has_genre_p GROUP BY tconst),
      vocab AS (SELECT list_sort(list(DISTINCT genreName)) AS v FROM has_genre_p)
      SELECT tconst, list_transform(v, lambda g: list_contains(items, g)) AS flags FROM gb, vocab""",
    "genre_itemsets": _GENRE_MINING + "SELECT items, freq, support FROM itemsets",
    "top_genre_itemsets": _GENRE_MINING + """SELECT CAST(row_number() OVER (ORDER BY freq DESC, items) AS INTEGER) AS rank,
      items, freq, support FROM itemsets ORDER BY freq DESC, items LIMIT 10""",
    "genre_rules_relational": _GENRE_MINING + "SELECT antecedents, consequents, support, confidence, lift FROM rules",
    "top_genre_rules": _ranked_rules(_GENRE_MINING),
    "director_itemsets": _people_mining("directs") + "SELECT items, freq, support FROM itemsets",
    "producer_itemsets": _people_mining("produces") + "SELECT items, freq, support FROM itemsets",
    "director_rules_at_scale": _people_mining(
        "directs", "greatest(2, CAST(ceil((SELECT count(*) FROM b_in) / 1000.0) AS BIGINT))")
    + "SELECT antecedents, consequents, support, confidence, lift FROM rules",
    "director_rules_relational": _people_mining("directs") + "SELECT antecedents, consequents, support, confidence, lift FROM rules",
    "top_director_rules": _ranked_rules(_people_mining("directs")),
    "producer_rules_relational": _people_mining("produces") + "SELECT antecedents, consequents, support, confidence, lift FROM rules",
    "writer_rules_relational": _people_mining("writes") + "SELECT antecedents, consequents, support, confidence, lift FROM rules",
    "actor_rules_relational": _people_mining("acts_in") + "SELECT antecedents, consequents, support, confidence, lift FROM rules",
    "director_rules_by_id": CATALOG + _mining(_pruned(
        "SELECT tconst AS basket, list_sort(list(DISTINCT nconst)) AS items FROM credit_p WHERE tbl = 'directs' GROUP BY tconst"
    ).strip(), "0.001", "0.3") + "SELECT antecedents, consequents, support, confidence, lift FROM rules",
    "person_documents": CATALOG + "SELECT CAST(nconst AS BIGINT) AS _id, primaryName, birthYear, deathYear FROM person_t",
    "person_documents_none_names": CATALOG + """SELECT CAST(nconst AS BIGINT) AS _id, coalesce(primaryName, 'None') AS primaryName,
      birthYear, deathYear FROM person_t""",
    "rating_documents": CATALOG + "SELECT CAST(tconst AS BIGINT) AS _id, CAST(averageRating AS DOUBLE) AS averageRating, numVotes FROM rating_p",
    "title_documents": CATALOG + """,
      g AS (SELECT tconst, list_sort(list(DISTINCT genreName)) AS genres FROM has_genre_p GROUP BY tconst),
      c AS (SELECT tconst,
              list_sort(list(DISTINCT CAST(nconst AS BIGINT)) FILTER (WHERE tbl = 'acts_in')) AS actors,
              list_sort(list(DISTINCT CAST(nconst AS BIGINT)) FILTER (WHERE tbl = 'directs')) AS directors,
              list_sort(list(DISTINCT CAST(nconst AS BIGINT)) FILTER (WHERE tbl = 'produces')) AS producers,
              list_sort(list(DISTINCT CAST(nconst AS BIGINT)) FILTER (WHERE tbl = 'writes')) AS writers
            FROM credit_p GROUP BY tconst)
      SELECT CAST(t.tconst AS BIGINT) AS _id, t.primaryTitle, t.originalTitle, t.titleType, t.isAdult,
             t.startYear, t.endYear, t.runtimeMinutes,
             coalesce(g.genres, []::VARCHAR[]) AS genres, coalesce(c.actors, []::BIGINT[]) AS actors,
             coalesce(c.directors, []::BIGINT[]) AS directors, coalesce(c.producers, []::BIGINT[]) AS producers,
             coalesce(c.writers, []::BIGINT[]) AS writers
      FROM title_p t LEFT JOIN g USING (tconst) LEFT JOIN c USING (tconst)""",
    "load_document_store": CATALOG + """SELECT * FROM (VALUES ('persons', (SELECT count(*) FROM person_t)),
      ('titles', (SELECT count(*) FROM title_p)), ('ratings', (SELECT count(*) FROM rating_p))) v(collection, documents)""",
    "scan_titles_with_producers": "SELECT _id, producers FROM title_docs WHERE len(producers) > 0",
    "director_id_vocabulary": """SELECT director_id, count(DISTINCT _id) AS titles FROM
      (SELECT _id, unnest(directors) AS director_id FROM title_docs) WHERE director_id IS NOT NULL GROUP BY director_id""",
    "resolve_director_names": "WITH " + _doc_names("directors").strip() + " SELECT _id, names FROM names",
    "rating_upsert": CATALOG + f""",
      u AS (SELECT {_tt('tconst')} AS tconst, {_rating("nullif(averageRating, '\\N')")} AS rating,
                   {_int("nullif(numVotes, '\\N')")} AS votes, updated_at FROM rating_updates),
      usable AS (SELECT tconst, CAST(rating AS DECIMAL(3,1)) AS averageRating, votes AS numVotes, updated_at FROM u
                 WHERE tconst IN (SELECT tconst FROM title_t) AND rating BETWEEN 0 AND 10 AND votes >= 0
                   AND updated_at IS NOT NULL),
      win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY updated_at DESC,
                    numVotes DESC, averageRating DESC) AS rn FROM usable) WHERE rn = 1)
      SELECT coalesce(w.tconst, r.tconst) AS tconst,
             CASE WHEN w.tconst IS NOT NULL THEN w.averageRating ELSE r.averageRating END AS averageRating,
             CASE WHEN w.tconst IS NOT NULL THEN w.numVotes ELSE r.numVotes END AS numVotes,
             w.updated_at
      FROM rating_t r FULL OUTER JOIN win w ON r.tconst = w.tconst""",
    "rating_history": CATALOG + f""",
      u AS (SELECT {_tt('tconst')} AS tconst, {_rating("nullif(averageRating, '\\N')")} AS rating,
                   {_int("nullif(numVotes, '\\N')")} AS votes, updated_at FROM rating_updates),
      usable AS (SELECT tconst, CAST(rating AS DECIMAL(3,1)) AS averageRating, votes AS numVotes, updated_at FROM u
                 WHERE tconst IN (SELECT tconst FROM title_t) AND rating BETWEEN 0 AND 10 AND votes >= 0
                   AND updated_at IS NOT NULL),
      kept AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY tconst, updated_at
                    ORDER BY numVotes DESC, averageRating DESC) = 1),
      every AS (SELECT tconst, averageRating, numVotes, NULL::TIMESTAMPTZ AS valid_from FROM rating_t
                UNION ALL SELECT tconst, averageRating, numVotes, updated_at FROM kept)
      SELECT tconst, CAST(row_number() OVER w AS INTEGER) AS version, averageRating, numVotes, valid_from,
             lead(valid_from) OVER w AS valid_to
      FROM every WINDOW w AS (PARTITION BY tconst ORDER BY valid_from NULLS FIRST)""",
    "person_careers": CATALOG + """,
      on_title AS (SELECT DISTINCT nconst, tconst FROM credit_p),
      roles AS (SELECT nconst, count(*) FILTER (WHERE tbl = 'acts_in') AS acted, count(*) FILTER (WHERE tbl = 'directs') AS directed,
                       count(*) FILTER (WHERE tbl = 'writes') AS wrote, count(*) FILTER (WHERE tbl = 'produces') AS produced
                FROM credit_p GROUP BY nconst)
      SELECT o.nconst, any_value(p.primaryName) AS primaryName, any_value(acted) AS acted, any_value(directed) AS directed,
             any_value(wrote) AS wrote, any_value(produced) AS produced, count(*) AS titles,
             min(t.startYear) AS first_year, max(t.startYear) AS last_year,
             CAST(sum(r.averageRating) AS DOUBLE) / count(r.averageRating) AS mean_rating
      FROM on_title o JOIN title_p t USING (tconst) LEFT JOIN rating_p r USING (tconst)
      JOIN person_t p ON p.nconst = o.nconst JOIN roles ON roles.nconst = o.nconst GROUP BY o.nconst""",
    "closest_collaborators": CATALOG + """,
      on_title AS (SELECT DISTINCT nconst, tconst FROM credit_p),
      shared AS (SELECT a.nconst, b.nconst AS collaborator, count(*) AS shared_titles
                 FROM on_title a JOIN on_title b ON a.tconst = b.tconst AND a.nconst <> b.nconst GROUP BY 1, 2)
      SELECT nconst, CAST(row_number() OVER w AS INTEGER) AS rank, collaborator, shared_titles FROM shared
      WINDOW w AS (PARTITION BY nconst ORDER BY shared_titles DESC, collaborator) QUALIFY row_number() OVER w <= 10""",
    "suggest_missing_genres": _GENRE_MINING + """SELECT basket AS tconst, consequents[1] AS genreName, max(confidence) AS confidence
      FROM b JOIN rules ON len(consequents) = 1 AND list_has_all(items, antecedents) AND NOT list_contains(items, consequents[1])
      GROUP BY 1, 2""",
    "daily_rating_update_counts": """SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*) AS updates,
      count(DISTINCT tconst) AS titles FROM (SELECT DISTINCT * FROM rating_updates) GROUP BY 1""",
}

# The streamed versions end in the same tables as their batch counterparts.
QUERIES["stream_rating_upsert"] = QUERIES["rating_upsert"]
QUERIES["stream_title_ingest"] = QUERIES["clean_title"]
QUERIES["stream_daily_rating_update_counts"] = QUERIES["daily_rating_update_counts"]
QUERIES["stream_credit_ingest"] = CATALOG + "SELECT tbl AS credit_table, tconst, nconst FROM credit_t"

# Title-document checks: one row per (_id, field, rule) broken.
_TITLE_DOC_VIOLATIONS = """
  tv AS (
    SELECT _id, 'primaryTitle' AS field, 'required' AS rule FROM title_docs WHERE primaryTitle IS NULL
    UNION ALL SELECT _id, 'titleType', 'required' FROM title_docs WHERE titleType IS NULL
    UNION ALL SELECT _id, 'isAdult', 'required' FROM title_docs WHERE isAdult IS NULL
    UNION ALL SELECT _id, '_id', 'required' FROM title_docs WHERE _id IS NULL
    UNION ALL SELECT _id, f, 'not_null' FROM (
      SELECT _id, 'originalTitle' AS f FROM title_docs WHERE originalTitle IS NULL
      UNION ALL SELECT _id, 'genres' FROM title_docs WHERE genres IS NULL
      UNION ALL SELECT _id, 'actors' FROM title_docs WHERE actors IS NULL
      UNION ALL SELECT _id, 'directors' FROM title_docs WHERE directors IS NULL
      UNION ALL SELECT _id, 'producers' FROM title_docs WHERE producers IS NULL
      UNION ALL SELECT _id, 'writers' FROM title_docs WHERE writers IS NULL)
    UNION ALL SELECT _id, 'primaryTitle', 'max_length' FROM title_docs WHERE length(primaryTitle) > 500
    UNION ALL SELECT _id, 'originalTitle', 'max_length' FROM title_docs WHERE length(originalTitle) > 500
    UNION ALL SELECT _id, 'titleType', 'max_length' FROM title_docs WHERE length(titleType) > 50
    UNION ALL SELECT _id, 'genres', 'null_element' FROM title_docs WHERE list_contains(list_transform(genres, lambda x: x IS NULL), true)
    UNION ALL SELECT _id, 'actors', 'null_element' FROM title_docs WHERE list_contains(list_transform(actors, lambda x: x IS NULL), true)
    UNION ALL SELECT _id, 'directors', 'null_element' FROM title_docs WHERE list_contains(list_transform(directors, lambda x: x IS NULL), true)
    UNION ALL SELECT _id, 'producers', 'null_element' FROM title_docs WHERE list_contains(list_transform(producers, lambda x: x IS NULL), true)
    UNION ALL SELECT _id, 'writers', 'null_element' FROM title_docs WHERE list_contains(list_transform(writers, lambda x: x IS NULL), true)),
  valid_docs AS (SELECT * FROM title_docs WHERE _id IS NOT NULL AND _id NOT IN (SELECT _id FROM tv WHERE _id IS NOT NULL))"""

QUERIES["validate_title_documents"] = "WITH " + _TITLE_DOC_VIOLATIONS.strip() + " SELECT DISTINCT _id, field, rule FROM tv"
QUERIES["append_title_documents"] = ("WITH " + _TITLE_DOC_VIOLATIONS.strip() + """
  SELECT _id, primaryTitle, originalTitle, titleType, isAdult, startYear, endYear, runtimeMinutes,
         genres, actors, directors, producers, writers FROM valid_docs""")
QUERIES["resumable_document_load"] = ("WITH " + _TITLE_DOC_VIOLATIONS.strip()
                                      + " SELECT _id, CAST(1 AS BIGINT) AS copies FROM valid_docs")
QUERIES["validate_person_documents"] = """SELECT DISTINCT _id, field, rule FROM (
    SELECT _id, '_id' AS field, 'required' AS rule FROM person_docs WHERE _id IS NULL
    UNION ALL SELECT _id, 'primaryName', 'not_null' FROM person_docs WHERE primaryName IS NULL
    UNION ALL SELECT _id, 'primaryName', 'max_length' FROM person_docs WHERE length(primaryName) > 255)"""

_DOC_GENRE_MINING = ("WITH RECURSIVE b AS (SELECT _id AS basket, "
                     "list_sort(list_distinct(list_filter(genres, lambda g: g IS NOT NULL))) AS items "
                     "FROM title_docs WHERE len(genres) > 0)"
                     + _mining_tail("0.01", "0.5"))
_RULE_COLUMNS = "SELECT antecedents, consequents, support, confidence, lift FROM rules"
QUERIES["genre_rules_documents"] = _DOC_GENRE_MINING + _RULE_COLUMNS
QUERIES["director_rules_documents"] = _doc_people_mining("directors", 2) + _RULE_COLUMNS
QUERIES["director_rules_documents_none_names"] = _doc_people_mining("directors", 2, null_name="None") + _RULE_COLUMNS
QUERIES["producer_rules_documents"] = _doc_people_mining("producers", 1, drop_empty=True) + _RULE_COLUMNS

QUERIES["person_quarantine"] = CATALOG + """SELECT raw_nconst AS nconst, raw_name AS primaryName, raw_birth AS birthYear, raw_death AS deathYear,
      primaryProfession, knownForTitles, reason FROM p_flags,
      (VALUES ('bad_type'), ('too_long'), ('repeated_key')) r(reason)
      WHERE (reason = 'bad_type' AND f_bad) OR (reason = 'too_long' AND f_long)
         OR (reason = 'repeated_key' AND f_repeated)"""
QUERIES["rating_quarantine"] = CATALOG + """,
      rq AS (SELECT raw_tconst, raw_averageRating, raw_numVotes,
                    (tconst IS NULL OR rating IS NULL OR abs(rating) >= 100 OR numVotes IS NULL) AS f_type,
                    coalesce(rating < 0 OR rating > 10 OR numVotes < 0, false) AS f_range, f_repeated,
                    (tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM title_t)) AS f_orphan
             FROM r_flags2)
      SELECT raw_tconst AS tconst, raw_averageRating AS averageRating, raw_numVotes AS numVotes, reason
      FROM rq, (VALUES ('bad_type'), ('out_of_range'), ('repeated_key'), ('orphan')) v(reason)
      WHERE (reason = 'bad_type' AND f_type) OR (reason = 'out_of_range' AND f_range)
         OR (reason = 'repeated_key' AND f_repeated) OR (reason = 'orphan' AND f_orphan)"""
QUERIES["ignored_rating_updates"] = CATALOG + f""",
      u AS (SELECT tconst AS raw_tconst, averageRating AS raw_averageRating, numVotes AS raw_numVotes, {_tt('tconst')} AS tconst, {_rating("nullif(averageRating, '\\N')")} AS rating,
                   {_int("nullif(numVotes, '\\N')")} AS numVotes, updated_at FROM rating_updates),
      v AS (SELECT *, coalesce(tconst IS NOT NULL AND rating BETWEEN 0 AND 10 AND numVotes >= 0
                               AND updated_at IS NOT NULL, false) AS usable FROM u)
      SELECT raw_tconst, raw_averageRating, raw_numVotes, updated_at,
             CASE WHEN usable THEN 'unknown_title' ELSE 'bad_value' END AS reason FROM v
      WHERE NOT usable OR tconst NOT IN (SELECT tconst FROM title_t)"""
QUERIES["orphan_credits"] = CATALOG + """
      SELECT tbl AS credit_table, tconst, nconst, 'title' AS parent_table FROM credit_parsed
        WHERE tconst NOT IN (SELECT tconst FROM title_t)
      UNION ALL SELECT tbl, tconst, nconst, 'person' FROM credit_parsed
        WHERE nconst NOT IN (SELECT nconst FROM person_t)"""
QUERIES["rating_update_lateness"] = """
      SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS updates,
             count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(updated_at) > 86400000000) AS late_updates,
             max(epoch_us(received_at) - epoch_us(updated_at)) AS max_delay_micros
      FROM (SELECT DISTINCT * FROM rating_updates) GROUP BY 1"""

_ITEMS = CATALOG + """,
      item AS (SELECT DISTINCT tconst, tbl, primaryName FROM named_p WHERE primaryName IS NOT NULL),
      vocabulary AS (SELECT tbl, primaryName, row_number() OVER (ORDER BY tbl, primaryName) - 1 AS position
                     FROM (SELECT DISTINCT tbl, primaryName FROM item))"""
QUERIES["title_people_one_hot"] = _ITEMS + """
      SELECT tconst, list_sort(list(position)) AS positions FROM item JOIN vocabulary USING (tbl, primaryName) GROUP BY tconst"""
QUERIES["recently_rated_titles"] = QUERIES["rating_upsert"].replace("SELECT coalesce(w.tconst", "merged AS (SELECT coalesce(w.tconst") \
    .replace("win AS (", "recent AS (SELECT DISTINCT tconst FROM usable WHERE timezone('UTC', updated_at)::DATE > "
             "(SELECT max(timezone('UTC', updated_at)::DATE) - 7 FROM usable)),\n      win AS (") \
    .replace("WHERE rn = 1)", "WHERE rn = 1),") + """),
      g AS (SELECT tconst, list_sort(list(DISTINCT genreName)) AS genres FROM has_genre_p GROUP BY tconst),
      n AS (SELECT tconst, list_sort(list(DISTINCT primaryName)) AS names FROM named_p
            WHERE tbl = 'directs' AND primaryName IS NOT NULL GROUP BY tconst)
      SELECT CAST(t.tconst AS BIGINT) AS _id, t.primaryTitle, t.startYear, coalesce(g.genres, []::VARCHAR[]) AS genres,
             coalesce(n.names, []::VARCHAR[]) AS director_names, m.averageRating, m.numVotes, m.updated_at
      FROM title_p t JOIN recent USING (tconst) JOIN merged m USING (tconst) LEFT JOIN g USING (tconst) LEFT JOIN n USING (tconst)"""


def _document_rows(docs: str, bad: str) -> str:
    """Distinct documents, and whether each breaks a rule or shares its id with another one."""
    return f"SELECT *, coalesce(_id NOT BETWEEN -2147483648 AND 2147483647, true) OR {bad} OR count(*) OVER (PARTITION BY _id) > 1 AS bad FROM (SELECT DISTINCT * FROM {docs})"


_LINKS = " UNION ALL ".join(f"SELECT '{t}' AS tbl, _id, unnest({f}) AS person FROM title_docs" for t, f in
                            (("directs", "directors"), ("writes", "writers"), ("produces", "producers"), ("acts_in", "actors")))
QUERIES["catalog_from_documents"] = f"""WITH
      p AS ({_document_rows("person_docs", "coalesce(length(primaryName) > 255, false)")}),
      t AS ({_document_rows("title_docs", "titleType IS NULL OR primaryTitle IS NULL OR isAdult IS NULL OR length(titleType) > 50 OR length(primaryTitle) > 500 OR coalesce(length(originalTitle) > 500, false)")}),
      kept_t AS (SELECT _id, isAdult FROM t WHERE NOT bad), kept_p AS (SELECT _id FROM p WHERE NOT bad),
      links AS (SELECT DISTINCT 'has_genre' AS tbl, _id, g AS item, list_contains({_GENRE_LIST}, g) AS known
                FROM (SELECT _id, unnest(genres) AS g FROM title_docs) WHERE g IS NOT NULL
                UNION ALL SELECT DISTINCT tbl, _id, CAST(person AS VARCHAR), person IN (SELECT _id FROM kept_p) FROM ({_LINKS}) WHERE person IS NOT NULL),
      rows AS (SELECT 'person' AS table_name, bad, false AS adult FROM p UNION ALL SELECT 'title', bad, coalesce(isAdult, false) FROM t
               UNION ALL SELECT 'genre', false, false FROM range(28)
               UNION ALL SELECT tbl, NOT known OR k._id IS NULL, coalesce(k.isAdult, false) FROM links l LEFT JOIN kept_t k USING (_id))
      SELECT table_name, coalesce(count(r.bad) FILTER (WHERE bad), 0) AS rejected, count(r.bad) FILTER (WHERE NOT bad AND NOT adult) AS rows
      FROM (SELECT unnest(['person', 'title', 'genre', 'has_genre', 'directs', 'writes', 'produces', 'acts_in']) AS table_name)
      LEFT JOIN rows r USING (table_name) GROUP BY table_name"""
QUERIES["genre_trends"] = CATALOG + """,
      g AS (SELECT * FROM title_p JOIN has_genre_p USING (tconst) LEFT JOIN rating_p USING (tconst) WHERE startYear IS NOT NULL),
      y AS (SELECT startYear, count(DISTINCT tconst) AS n FROM g GROUP BY startYear)
      SELECT genreName, startYear, count(*) AS titles, count(*) / any_value(n)::DOUBLE AS share, coalesce(sum(numVotes), 0) AS votes,
             CAST(sum(averageRating * numVotes) AS DOUBLE) / nullif(sum(numVotes), 0) AS mean_rating
      FROM g JOIN y USING (startYear) GROUP BY genreName, startYear"""
