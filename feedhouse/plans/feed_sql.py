"""Independent SQL statements of the feed jobs, for checking them with DuckDB.

Each constant computes the same result as the job of the same name in ``feedhouse.plans.feed``
over tables registered as views under their own names (feed_files, feed_rows, ...). They are
written in DuckDB's dialect and share the common table expressions below. Tests run both and
compare the rows.
"""

from __future__ import annotations

from feedhouse.functions.text import NA_TOKENS, WHITESPACE_CLASS_BODY

_WS = WHITESPACE_CLASS_BODY
_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _na(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_NA}) THEN NULL ELSE {x} END)"


def _key(x: str) -> str:
    return f"lower(replace({_trim(x)}, ' ', '_'))"


def _clean(x: str) -> str:
    stripped = f"regexp_replace({_trim(f'lower({x})')}, '[^a-zA-Z0-9{_WS}]', '', 'g')"
    return f"(CASE WHEN {x} IS NULL OR {_trim(stripped)} = '' THEN 'no data' ELSE {stripped} END)"


def _whole(x: str) -> str:
    return f"(CASE WHEN regexp_matches({_trim(x)}, '^[+-]?[0-9]+$') THEN TRY_CAST({_trim(x)} AS BIGINT) END)"


def _tail(h: str) -> str:
    return f"({h} = '' OR {h} = 'top related titles' OR contains({_key(h)}, 'column_'))"


# Per-landing profile: status, counts, replaced flag, staging table and column positions.
FEED_PROFILE_CTES = f"""
files AS (
  SELECT file_id, path, file_name, arrived_at, produced_at, header,
         CASE WHEN header IS NOT NULL THEN len(header) END AS width
  FROM feed_files),
widths AS (
  SELECT file_id, n_cells, count(*) AS n
  FROM (SELECT DISTINCT file_id, line_no, len(cells) AS n_cells FROM feed_rows)
  GROUP BY file_id, n_cells),
stats AS (
  SELECT w.file_id, sum(w.n) AS n_records,
         sum(CASE WHEN w.n_cells < f.width THEN w.n ELSE 0 END) AS n_short,
         max(w.n_cells) AS max_cells
  FROM widths w JOIN files f USING (file_id) GROUP BY w.file_id),
prof0 AS (
  SELECT f.*, coalesce(s.n_records, 0)::BIGINT AS n_records, coalesce(s.n_short, 0)::BIGINT AS n_short,
    CASE
      WHEN f.path <> 'imports/' || f.file_name THEN 'skipped_path'
      WHEN NOT suffix(f.file_name, '.csv') OR starts_with(f.file_name, '_') OR starts_with(f.file_name, '.')
        THEN 'skipped_name'
      WHEN f.header IS NULL THEN 'rejected_zero_bytes'
      WHEN NOT coalesce(list_bool_or(list_transform(f.header, lambda h: lower({_trim('h')}) = 'title')), false)
        THEN 'rejected_no_title'
      WHEN coalesce(s.max_cells > f.width, false) THEN 'rejected_long_record'
      WHEN coalesce(s.n_records, 0) = 0 THEN 'skipped_empty'
      ELSE 'loaded' END AS status
  FROM files f LEFT JOIN stats s USING (file_id)),
prof AS (
  SELECT p.*,
    CASE WHEN status = 'loaded'
      THEN regexp_replace(lower({_trim("split_part(file_name, '.', 1)")}), '[^a-z0-9_]', '_', 'g') END AS table_name,
    EXISTS (SELECT 1 FROM prof0 q WHERE q.path = p.path AND q.status = 'loaded'
            AND (q.arrived_at > p.arrived_at OR (q.arrived_at = p.arrived_at AND q.file_id > p.file_id))) AS replaced,
    list_position(list_transform(header, lambda h: lower({_trim('h')}) = 'title'), true) - 1 AS title_pos,
    list_position(list_transform(header, lambda h: {_key('h')} = 'pdl_count'), true) - 1 AS count_pos,
    list_filter(list_transform(header, lambda h, i: CASE WHEN {_tail('h')} THEN i - 1 END),
                lambda x: x IS NOT NULL) AS tail_pos
  FROM prof0 p),
lrec AS (
  SELECT r.file_id, r.line_no, r.cells, p.file_name, p.table_name, p.arrived_at, p.replaced, p.width,
         {_na('r.cells[p.title_pos + 1]')} AS raw_title,
         r.cells[p.count_pos + 1] AS raw_count,
         list_filter(list_transform(p.tail_pos, lambda q: lower({_trim(_na('r.cells[q + 1]'))})),
                     lambda x: x IS NOT NULL) AS related
  FROM (SELECT DISTINCT file_id, line_no, cells FROM feed_rows) r
  JOIN prof p USING (file_id) WHERE p.status = 'loaded'),
stage AS (
  SELECT table_name, file_name AS source_file, file_id, arrived_at, title,
         first(pdl ORDER BY line_no) AS pdl_count,
         list_sort(list_distinct(flatten(list(related)))) AS top_related_titles
  FROM (SELECT *, {_clean('raw_title')} AS title, {_whole('raw_count')} AS pdl FROM lrec WHERE NOT replaced)
  GROUP BY table_name, file_name, file_id, arrived_at, title)
"""

FEED_LOAD_AUDIT_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT file_id, status, table_name, n_records, n_short, replaced FROM prof"""

CLEAN_TITLES_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT raw_title, {_clean('raw_title')} AS title, count(*) AS n_records FROM lrec GROUP BY raw_title"""

# Not a job of its own: every landing with its status and the distinct cleaned titles it holds if it loads.
CLEANED_TITLES_PER_FILE = f"""WITH {FEED_PROFILE_CTES}
SELECT p.file_id, p.file_name, p.arrived_at, p.status, p.n_records,
       (SELECT count(DISTINCT {_clean('raw_title')}) FROM lrec l WHERE l.file_id = p.file_id) AS n_titles
FROM prof p"""

PACK_RELATED_TITLES_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT file_id, line_no, related FROM lrec"""

STAGE_TITLE_FEED_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT table_name, source_file, title, pdl_count, top_related_titles FROM stage"""

MERGE_TITLES_ACROSS_FILES_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT table_name, title, arg_max_null(pdl_count, (arrived_at, file_id)) AS pdl_count,
       list_sort(list_distinct(flatten(list(top_related_titles)))) AS top_related_titles,
       count(*) AS n_files
FROM stage GROUP BY table_name, title"""

TITLE_COUNT_CONFLICTS_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT title, count(*) AS n_files, min(pdl_count) AS min_count, max(pdl_count) AS max_count
FROM stage WHERE pdl_count IS NOT NULL GROUP BY title HAVING count(DISTINCT pdl_count) >= 2"""

STAGING_CATALOG_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT s.table_name,
       (SELECT arg_min(p.file_name, (p.arrived_at, p.file_id)) FROM prof p
         WHERE p.status = 'loaded' AND NOT p.replaced AND p.table_name = s.table_name) AS first_file,
       count(DISTINCT s.source_file) AS n_files, count(*) AS n_rows
FROM stage s GROUP BY s.table_name"""

NOT_NULL_VIOLATIONS_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT table_name, c.column_name,
       CASE c.column_name WHEN 'title' THEN count_if(title IS NULL)
                          WHEN 'pdl_count' THEN count_if(pdl_count IS NULL)
                          ELSE count_if(top_related_titles IS NULL) END AS n_null,
       count(*) AS n_rows
FROM stage, (VALUES ('title'), ('pdl_count'), ('top_related_titles')) c(column_name)
GROUP BY table_name, c.column_name"""

QUARANTINE_BAD_RECORDS_SQL = f"""WITH {FEED_PROFILE_CTES},
rec AS (
  SELECT r.file_id, r.line_no, r.cells, len(r.cells) AS n, p.width, p.status = 'loaded' AS ok,
         r.cells[p.count_pos + 1] AS cnt, {_na('r.cells[p.title_pos + 1]')} AS raw
  FROM (SELECT DISTINCT file_id, line_no, cells FROM feed_rows) r JOIN prof p USING (file_id)
  WHERE p.width IS NOT NULL)
SELECT file_id, line_no, 'long_record' AS reason, cells FROM rec WHERE n > width
UNION ALL SELECT file_id, line_no, 'short_record', cells FROM rec WHERE ok AND n < width
UNION ALL SELECT file_id, line_no, 'bad_count', cells FROM rec
  WHERE ok AND {_na('cnt')} IS NOT NULL AND {_whole('cnt')} IS NULL
UNION ALL SELECT file_id, line_no, 'count_over_int', cells FROM rec
  WHERE ok AND ({_whole('cnt')} < -2147483648 OR {_whole('cnt')} > 2147483647)
UNION ALL SELECT file_id, line_no, 'no_title', cells FROM rec WHERE ok AND {_clean('raw')} = 'no data'"""

CLEANED_TITLE_COLLISIONS_SQL = f"""WITH {FEED_PROFILE_CTES},
ct AS (SELECT raw_title, {_clean('raw_title')} AS title, count(*) AS n_records FROM lrec GROUP BY raw_title)
SELECT title, count(*) AS n_raw, sum(n_records) AS n_records FROM ct GROUP BY title HAVING count(*) >= 2"""

TITLES_LOST_TO_CLEANING_SQL = f"""WITH {FEED_PROFILE_CTES},
ct AS (SELECT raw_title, {_clean('raw_title')} AS title, count(*) AS n_records FROM lrec GROUP BY raw_title),
r AS (
  SELECT raw_title, title, n_records,
    CASE WHEN title = 'no data' THEN 'blanked'
         WHEN regexp_matches(regexp_replace(raw_title, '[\\x{{0}}-\\x{{7F}}]', '', 'g'), '[\\p{{L}}\\p{{Nd}}]')
           THEN 'non_ascii_deleted' END AS reason
  FROM ct WHERE raw_title IS NOT NULL AND raw_title NOT IN ({_NA}))
SELECT raw_title, title, reason, n_records FROM r WHERE reason IS NOT NULL"""


STAGING_LOAD_LOG_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT file_id, file_name, status, table_name, n_records,
       (SELECT count(*) FROM stage s WHERE s.file_id = p.file_id) AS n_titles
FROM prof p"""

TITLE_COUNT_HISTORY_SQL = f"""WITH {FEED_PROFILE_CTES},
counted AS (
  SELECT title, file_id, arrived_at, pdl_count,
         row_number() OVER (PARTITION BY title ORDER BY arrived_at, file_id) AS place,
         row_number() OVER (PARTITION BY title, pdl_count ORDER BY arrived_at, file_id) AS place_in_count
  FROM stage WHERE pdl_count IS NOT NULL),
runs AS (
  SELECT title, pdl_count, min(place) AS place, count(*) AS n_files
  FROM counted GROUP BY title, pdl_count, place - place_in_count)
SELECT r.title, c.file_id AS first_file_id, r.pdl_count, c.arrived_at AS valid_from,
       (SELECT n.arrived_at FROM counted n WHERE n.title = r.title AND n.place = r.place + r.n_files) AS valid_to,
       r.n_files
FROM runs r JOIN counted c ON c.title = r.title AND c.place = r.place"""

DELIVERY_CHANGE_LOG_SQL = f"""WITH {FEED_PROFILE_CTES},
d AS (SELECT table_name, file_id, lag(file_id) OVER (PARTITION BY table_name ORDER BY arrived_at, file_id) AS before
      FROM (SELECT DISTINCT table_name, file_id, arrived_at FROM stage)),
t AS (SELECT d.table_name, d.file_id, d.before, s.title FROM d JOIN stage s ON s.file_id IN (d.file_id, d.before)
      GROUP BY ALL),
b AS (SELECT t.table_name, t.file_id, t.title, o.title IS NULL AS added, n.title IS NULL AS removed, o.pdl_count AS old_count,
             n.pdl_count AS new_count, coalesce(o.top_related_titles, []) AS old, coalesce(n.top_related_titles, []) AS new
      FROM t LEFT JOIN stage o ON o.file_id = t.before AND o.title = t.title
      LEFT JOIN stage n ON n.file_id = t.file_id AND n.title = t.title)
SELECT table_name, file_id, title, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       old_count, new_count, list_sort(list_filter(new, lambda x: NOT list_contains(old, x))) AS related_added,
       list_sort(list_filter(old, lambda x: NOT list_contains(new, x))) AS related_removed
FROM b WHERE added OR removed OR old_count IS DISTINCT FROM new_count OR old <> new"""
