"""DuckDB statements that restate the monthly series preparation, used as
reference SQL for the monthly jobs: parse the period text, count each
reading once, average per series and month, then lay the months on a
gap-free grid carrying the last value forward."""

MONTHLY_MEANS_CTE = r"""p AS (
  SELECT *, regexp_replace(regexp_replace(period_text, '^[\s\x{FEFF}]+', ''), '\s+$', '') s FROM monthly_readings
), pm AS (
  SELECT reading_id, series_name, source, value, period_text,
    CASE WHEN regexp_matches(s, '^000\d-\d{1,2}$') THEN try_strptime('190' || substr(s, 4, 1) || '-' || split_part(s, '-', 2) || '-1', '%Y-%m-%d')
         WHEN regexp_matches(s, '^\d{4}-\d{1,2}$') THEN try_strptime(s || '-1', '%Y-%m-%d')
         WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y')
         WHEN regexp_matches(s, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(s, '%Y-%m-%d') END ts
  FROM p
), rd AS (
  SELECT DISTINCT ON (reading_id) reading_id, series_name, source, value, period_text, CAST(date_trunc('month', ts) AS DATE) AS month FROM pm
), mm AS (
  SELECT series_name, month, avg(value) y, count(*)::BIGINT n_readings, count_if(value IS NULL)::BIGINT n_null, min(source) source
  FROM rd WHERE month IS NOT NULL GROUP BY 1, 2
)"""

MONTHLY_GRID_CTE = MONTHLY_MEANS_CTE + r""", rng AS (
  SELECT series_name, min(month) f, max(month) l FROM mm WHERE y IS NOT NULL GROUP BY 1
), sp AS (
  SELECT series_name, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM rng
), g AS (
  SELECT sp.series_name, sp.month,
         last_value(mm.y IGNORE NULLS) OVER (PARTITION BY sp.series_name ORDER BY sp.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) y
  FROM sp LEFT JOIN mm USING (series_name, month)
), gp AS (
  SELECT *, (row_number() OVER (PARTITION BY series_name ORDER BY month) - 1) pos, count(*) OVER (PARTITION BY series_name) n FROM g
)"""
