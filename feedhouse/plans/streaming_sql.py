"""Independent DuckDB statements of the final results of the streaming jobs."""

from __future__ import annotations

from feedhouse.plans import feed_sql
from feedhouse.plans.feed_sql import FEED_PROFILE_CTES, _clean, _na, _trim, _whole

STREAM_TITLE_FEED_SQL = feed_sql.STAGE_TITLE_FEED_SQL

STREAM_TOP_RELATED_TITLES_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT related_title, count(*) AS n_rows
FROM (SELECT unnest(top_related_titles) AS related_title FROM stage)
GROUP BY related_title ORDER BY n_rows DESC, related_title LIMIT 10"""

STREAM_FEED_VOLUME_HOURLY_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT date_trunc('hour', arrived_at) AS window_start, count(*) AS n_landings,
       count_if(status = 'loaded') AS n_loaded,
       sum(CASE WHEN status = 'loaded' THEN n_records ELSE 0 END)::BIGINT AS n_records
FROM prof GROUP BY window_start"""

STREAM_NEW_TITLES_SQL = f"""WITH {FEED_PROFILE_CTES},
t AS (SELECT DISTINCT {_clean('raw_title')} AS title, file_id, arrived_at FROM lrec)
SELECT title, arg_min(file_id, (arrived_at, file_id)) AS first_file_id, min(arrived_at) AS first_arrived_at
FROM t GROUP BY title"""

STREAM_LATE_FILE_ALERTS_SQL = """
SELECT file_id, file_name, floor((epoch_us(arrived_at) - epoch_us(produced_at)) / 1000000)::BIGINT AS lag_seconds
FROM feed_files
WHERE produced_at IS NOT NULL AND epoch_us(arrived_at) - epoch_us(produced_at) > 86400000000"""

STREAM_DEDUPE_RECORDS_SQL = "SELECT DISTINCT file_id, line_no, cells FROM feed_rows"

STREAM_UPSERT_WAREHOUSE_TITLES_SQL = f"""WITH {FEED_PROFILE_CTES},
st AS (SELECT {_clean('raw_title')} AS title, file_id, arrived_at,
              first({_whole('raw_count')} ORDER BY line_no) AS pdl_count
       FROM lrec GROUP BY ALL),
win AS (SELECT title AS job_title, arg_max(pdl_count, (arrived_at, file_id)) AS new_count
        FROM st WHERE pdl_count IS NOT NULL GROUP BY title)
SELECT coalesce(w.job_title, s.job_title) AS job_title, coalesce(s.new_count, w.pdl_count) AS pdl_count
FROM warehouse_titles w FULL OUTER JOIN win s ON w.job_title = s.job_title"""

STREAM_TITLE_RECORDS_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT r.file_id, r.line_no, p.file_name, p.arrived_at, {_clean(_na('r.cells[p.title_pos + 1]'))} AS title,
       {_whole('r.cells[p.count_pos + 1]')} AS pdl_count,
       list_filter(list_transform(p.tail_pos, lambda q: lower({_trim(_na('r.cells[q + 1]'))})), lambda x: x IS NOT NULL) AS related
FROM (SELECT DISTINCT file_id, line_no, cells FROM feed_rows) r JOIN prof p USING (file_id)
WHERE p.status IN ('loaded', 'rejected_long_record')"""

LIVE_TITLE_SUMMARY_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT title, count(*) AS n_files, len(list_distinct(flatten(list(top_related_titles))))::BIGINT AS n_related,
       arg_max(pdl_count, (arrived_at, file_id)) AS pdl_count
FROM stage GROUP BY title"""
