"""Independent DuckDB statements of the warehouse jobs in ``feedhouse.plans.warehouse``."""

from __future__ import annotations

from feedhouse.plans.feed_sql import FEED_PROFILE_CTES

_CAND = "(SELECT title AS job_title, pdl_count FROM stage WHERE table_name = 'title_feed')"
_CHILD = ("(SELECT title AS job_title, unnest(top_related_titles) AS related_title "
          "FROM stage WHERE table_name = 'title_feed')")


def _quote(e: str) -> str:
    needs = (f"({e} = '' OR lower({e}) = 'null' OR regexp_matches({e}, '[ \\t\\n\\r\\x0B\\f,{{}}\"\\\\]'))")
    esc = f"regexp_replace({e}, '([\"\\\\])', '\\\\\\1', 'g')"
    return f"(CASE WHEN {needs} THEN '\"' || {esc} || '\"' ELSE {e} END)"


_LITERAL = f"('{{' || array_to_string(list_transform(top_related_titles, lambda e: {_quote('e')}), ',') || '}}')"


def _rounded(total: str, n: str) -> str:
    return f"(sign({total}) * ((2 * abs({total}) + {n}) // (2 * {n})))::BIGINT"


JOB_TITLES_SQL = f"WITH {FEED_PROFILE_CTES} SELECT * FROM {_CAND}"

RELATED_TITLES_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT row_number() OVER (ORDER BY job_title, related_title) AS id, job_title, related_title FROM {_CHILD}"""

ASSIGN_RELATED_IDS_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT (SELECT coalesce(max(id), 0) FROM warehouse_related)
       + row_number() OVER (ORDER BY job_title, related_title) AS id, job_title, related_title FROM {_CHILD}"""

ARRAY_LITERAL_TEXT_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT source_file, title, {_LITERAL} AS literal FROM stage"""

RELATED_TITLES_LEGACY_TEXT_SQL = f"""WITH {FEED_PROFILE_CTES},
lit AS (SELECT title, {_LITERAL} AS t FROM stage WHERE table_name = 'title_feed'),
inner_text AS (SELECT title, substr(t, 2, length(t) - 2) AS s FROM lit)
SELECT title AS job_title, trim(unnest(string_split(s, ',')), '"') AS related_title
FROM inner_text WHERE s <> ''"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""WITH {FEED_PROFILE_CTES},
k AS (SELECT job_title, 1 AS s, 0 AS w FROM {_CAND} UNION ALL SELECT job_title, 0, 1 FROM warehouse_titles)
SELECT job_title, sum(s)::BIGINT AS n_staged, sum(w)::BIGINT AS n_stored FROM k GROUP BY job_title
HAVING job_title IS NULL OR count(*) > 1"""

ORPHAN_RELATED_TITLES_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT job_title, related_title, count(*) AS n FROM {_CHILD} c
WHERE NOT EXISTS (SELECT 1 FROM warehouse_titles w WHERE w.job_title = c.job_title)
GROUP BY job_title, related_title"""

LOAD_WAREHOUSE_SQL = f"""WITH {FEED_PROFILE_CTES},
cand AS {_CAND}, child AS {_CHILD}
SELECT 'duplicate_title' AS "check", job_title, count(*) AS n
FROM (SELECT job_title FROM cand UNION ALL SELECT job_title FROM warehouse_titles) GROUP BY job_title HAVING count(*) > 1
UNION ALL
SELECT 'null_count', job_title, count(*) FROM cand WHERE pdl_count IS NULL GROUP BY job_title
UNION ALL
SELECT 'orphan', job_title, count(*) FROM child c
WHERE c.job_title NOT IN (SELECT job_title FROM cand UNION SELECT job_title FROM warehouse_titles)
GROUP BY job_title"""

UPSERT_WAREHOUSE_TITLES_SQL = f"""WITH {FEED_PROFILE_CTES},
win AS (SELECT title AS job_title, arg_max(pdl_count, (arrived_at, file_id)) AS new_count
        FROM stage WHERE pdl_count IS NOT NULL GROUP BY title)
SELECT coalesce(w.job_title, s.job_title) AS job_title, coalesce(s.new_count, w.pdl_count) AS pdl_count,
  CASE WHEN w.job_title IS NULL THEN 'inserted' WHEN s.job_title IS NULL THEN 'kept'
       WHEN s.new_count = w.pdl_count THEN 'unchanged' ELSE 'updated' END AS action
FROM warehouse_titles w FULL OUTER JOIN win s ON w.job_title = s.job_title"""

# Both warehouse tables after a refresh, as parent and child.
_REFRESHED = f"""{FEED_PROFILE_CTES},
win AS (SELECT title AS job_title, arg_max(pdl_count, (arrived_at, file_id)) AS new_count
        FROM stage WHERE pdl_count IS NOT NULL GROUP BY title),
parent AS (SELECT coalesce(w.job_title, s.job_title) AS job_title, coalesce(s.new_count, w.pdl_count) AS pdl_count
           FROM warehouse_titles w FULL OUTER JOIN win s ON w.job_title = s.job_title),
pairs AS (SELECT DISTINCT title AS job_title, unnest(top_related_titles) AS related_title FROM stage),
new AS (SELECT * FROM pairs p WHERE job_title IN (SELECT job_title FROM parent)
        AND NOT EXISTS (SELECT 1 FROM warehouse_related r
                        WHERE r.job_title = p.job_title AND r.related_title = p.related_title)),
child AS (SELECT id, job_title, related_title FROM warehouse_related
          UNION ALL
          SELECT (SELECT coalesce(max(id), 0) FROM warehouse_related)
                 + row_number() OVER (ORDER BY job_title, related_title), job_title, related_title FROM new)"""

REFRESH_WAREHOUSE_SQL = f"""WITH {_REFRESHED}
SELECT c.id, c.job_title, c.related_title, p.pdl_count FROM child c LEFT JOIN parent p ON p.job_title = c.job_title"""

RUN_TITLE_WAREHOUSE_SQL = f"""WITH {_REFRESHED}
SELECT job_title, pdl_count, (SELECT count(*) FROM child c WHERE c.job_title = p.job_title) AS n_related FROM parent p"""

REFRESH_STAR_SCHEMA_SQL = f"""WITH {_REFRESHED},
known AS (
  SELECT title, row_number() OVER (ORDER BY title) AS title_id
  FROM (SELECT job_title AS title FROM warehouse_titles UNION SELECT job_title FROM warehouse_related
        UNION SELECT related_title FROM warehouse_related)),
found AS (SELECT job_title AS title FROM parent UNION SELECT job_title FROM child UNION SELECT related_title FROM child),
lookup AS (
  SELECT title, title_id FROM known
  UNION ALL SELECT title, (SELECT coalesce(max(title_id), 0) FROM known) + row_number() OVER (ORDER BY title)
            FROM found WHERE title NOT IN (SELECT title FROM known))
SELECT c.id, a.title_id AS job_title_id, b.title_id AS related_title_id, p.pdl_count
FROM child c JOIN lookup a ON a.title = c.job_title JOIN lookup b ON b.title = c.related_title
LEFT JOIN parent p ON p.job_title = c.job_title"""

SEED_DEFAULT_TITLES_SQL = """
SELECT job_title, pdl_count FROM warehouse_titles
UNION ALL
SELECT job_title, pdl_count FROM seed_titles WHERE NOT EXISTS (SELECT 1 FROM warehouse_titles)"""

_COUNTS = """(SELECT t.job_title, count(r.related_title) AS count
  FROM warehouse_titles t LEFT JOIN warehouse_related r ON r.job_title = t.job_title GROUP BY t.job_title)"""

TOP_RELATED_TITLES_SQL = f"SELECT * FROM {_COUNTS} ORDER BY count DESC, job_title LIMIT 10"

TITLE_PDL_COUNT_SQL = TOP_RELATED_TITLES_SQL

MANAGER_TITLES_SQL = f"""
SELECT {_rounded('sum(t.pdl_count)', 'count(*)')} AS avg_pdl_count
FROM warehouse_titles t JOIN warehouse_related r ON r.job_title = t.job_title
WHERE r.related_title LIKE 'manager' GROUP BY r.related_title"""

TOP_TITLES_BY_PDL_COUNT_SQL = "SELECT job_title, pdl_count FROM warehouse_titles ORDER BY pdl_count DESC, job_title LIMIT 10"

ROUNDED_AVG_PDL_BY_RELATED_SQL = f"""
SELECT r.related_title, count(*) AS n_pairs, {_rounded('sum(t.pdl_count)', 'count(*)')} AS avg_pdl_count
FROM warehouse_related r JOIN warehouse_titles t ON r.job_title = t.job_title GROUP BY r.related_title"""

TITLES_WITH_RELATED_LIKE_SQL = """
SELECT r.id, r.job_title, r.related_title, t.pdl_count
FROM warehouse_related r JOIN warehouse_titles t ON r.job_title = t.job_title
WHERE r.related_title LIKE '%manager%'"""

RELATED_TITLE_POPULARITY_SQL = """
SELECT related_title, count(DISTINCT job_title) AS n_titles, count(*) AS n_rows
FROM warehouse_related GROUP BY related_title ORDER BY n_titles DESC, related_title LIMIT 20"""

CONTENT_UUID_ROWS_SQL = """
SELECT job_title, pdl_count,
  regexp_replace(md5(job_title || ',' || pdl_count::VARCHAR),
                 '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\\1-\\2-\\3-\\4-\\5') AS row_uuid
FROM warehouse_titles"""
