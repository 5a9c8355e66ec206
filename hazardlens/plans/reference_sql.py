"""Reference SQL (DuckDB dialect) for results whose rows are fully determined.

Each constant computes one published result straight from the input tables,
registered as views named ``storm_files``, ``storm_details``,
``census_vulnerability`` and ``tract_shapes``. The tests run them in DuckDB and
compare with the Spark jobs. They are written for clarity, not speed.
"""

from __future__ import annotations

# Shared steps: selected files, landed rows, cleaned events, severe events,
# episodes and the dense panel.
_SELECTED = r"""
sel AS (
  SELECT file_name,
         CAST(regexp_extract(file_name, '^StormEvents_details-ftp_v1\.0_d(\d{4})_c.*\.csv\.gz', 1) AS INTEGER)
           AS file_year,
         regexp_extract(file_name, '_d\d{4}_c(.{8})', 1) AS revision,
         size_bytes, modified_at
  FROM storm_files
  WHERE regexp_matches(file_name, '^StormEvents_details-ftp_v1\.0_d(\d{4})_c.*\.csv\.gz')
    AND CAST(regexp_extract(file_name, '^StormEvents_details-ftp_v1\.0_d(\d{4})_c.*\.csv\.gz', 1) AS INTEGER)
        BETWEEN 1999 AND 2024
),
raw AS (
  SELECT d.*, s.file_year AS FILE_YEAR FROM storm_details d JOIN sel s ON d.SOURCE_FILE = s.file_name
)"""

_CLEAN = _SELECTED + r""",
parsed AS (
  SELECT raw.*, BEGIN_YEARMONTH // 100 AS y, BEGIN_YEARMONTH % 100 AS m,
         TRY_CAST(trim(CAST(STATE_FIPS AS VARCHAR)) AS DOUBLE) AS sd,
         TRY_CAST(trim(CAST(CZ_FIPS AS VARCHAR)) AS DOUBLE) AS cd
  FROM raw
),
dated AS (
  SELECT *,
    CASE WHEN BEGIN_DAY IS NULL THEN 'null_day'
         WHEN m NOT BETWEEN 1 AND 12 THEN 'bad_month'
         WHEN BEGIN_DAY < 1
           OR BEGIN_DAY > day(last_day(make_date(y, CASE WHEN m BETWEEN 1 AND 12 THEN m ELSE 1 END, 1)))
           THEN 'bad_day' END AS reason,
    CASE WHEN abs(sd) < 1e15 THEN printf('%02d', CAST(trunc(sd) AS BIGINT))
         WHEN isfinite(sd) THEN printf('%.0f', sd) ELSE '99' END AS st,
    CASE WHEN abs(cd) < 1e15 THEN printf('%03d', CAST(trunc(cd) AS BIGINT))
         WHEN isfinite(cd) THEN printf('%.0f', cd) ELSE '999' END AS cz
  FROM parsed
),
valid AS (
  SELECT *, make_date(y, m, BEGIN_DAY) AS DATE FROM dated WHERE reason IS NULL
),
clean AS (
  SELECT EPISODE_ID, EVENT_ID, EVENT_TYPE, cz AS CZ_FIPS, st AS STATE_FIPS,
         INJURIES_DIRECT, INJURIES_INDIRECT, DEATHS_DIRECT, DEATHS_INDIRECT, DAMAGE_PROPERTY,
         DATE, CAST(year(DATE) AS INTEGER) AS YEAR, st || cz AS CO_FIPS
  FROM valid
  WHERE st || cz BETWEEN '01001' AND '56045' AND NOT starts_with(st || cz, '99')
),
severe AS (
  SELECT * FROM clean
  WHERE COALESCE(INJURIES_DIRECT > 0, false) OR COALESCE(INJURIES_INDIRECT > 0, false)
     OR COALESCE(DEATHS_DIRECT > 0, false) OR COALESCE(DEATHS_INDIRECT > 0, false)
),
direct AS (
  SELECT * FROM clean
  WHERE COALESCE(INJURIES_DIRECT > 0, false) OR COALESCE(DEATHS_DIRECT > 0, false)
)"""

_PANEL = _CLEAN + r""",
episodes AS (
  SELECT CO_FIPS AS county_fips, EPISODE_ID AS episode_id, YEAR AS year,
         CAST(COALESCE(SUM(DEATHS_DIRECT), 0) AS BIGINT) AS deaths_direct,
         CAST(COALESCE(SUM(DEATHS_INDIRECT), 0) AS BIGINT) AS deaths_indirect,
         CAST(COALESCE(SUM(INJURIES_DIRECT), 0) AS BIGINT) AS injuries_direct,
         CAST(COALESCE(SUM(INJURIES_INDIRECT), 0) AS BIGINT) AS injuries_indirect,
         COALESCE(array_to_string(list_sort(list_distinct(list(EVENT_TYPE) FILTER (WHERE EVENT_TYPE IS NOT NULL))),
                                  ', '), '') AS event_types,
         first(DATE ORDER BY EVENT_ID, DATE) AS first_date
  FROM severe WHERE EPISODE_ID IS NOT NULL
  GROUP BY CO_FIPS, EPISODE_ID, YEAR
),
annual AS (
  SELECT county_fips, year, COUNT(*) AS event_count,
         CAST(SUM(deaths_direct) AS BIGINT) AS total_deaths_direct,
         CAST(SUM(deaths_indirect) AS BIGINT) AS total_deaths_indirect,
         CAST(SUM(injuries_direct) AS BIGINT) AS total_injuries_direct,
         CAST(SUM(injuries_indirect) AS BIGINT) AS total_injuries_indirect,
         array_to_string(list_sort(list_distinct(list(event_types))), ', ') AS event_types,
         first(first_date ORDER BY episode_id) AS first_event_date
  FROM episodes GROUP BY county_fips, year
),
years AS (
  SELECT CAST(unnest(generate_series(MIN(year), MAX(year))) AS INTEGER) AS year FROM episodes
),
panel AS (
  SELECT c.county_fips, y.year,
         COALESCE(a.event_count, 0) AS event_count,
         COALESCE(a.total_deaths_direct, 0) AS total_deaths_direct,
         COALESCE(a.total_deaths_indirect, 0) AS total_deaths_indirect,
         COALESCE(a.total_injuries_direct, 0) AS total_injuries_direct,
         COALESCE(a.total_injuries_indirect, 0) AS total_injuries_indirect,
         COALESCE(a.event_types, '') AS event_types,
         a.first_event_date
  FROM (SELECT DISTINCT county_fips FROM episodes) c CROSS JOIN years y
  LEFT JOIN annual a ON a.county_fips = c.county_fips AND a.year = y.year
),
frequency AS (
  SELECT county_fips,
         round_even(AVG(event_count) * 1e4, 0) / 1e4 AS lambda_hat,
         round_even(VAR_SAMP(event_count) * 1e4, 0) / 1e4 AS variance,
         round_even(STDDEV_SAMP(event_count) * 1e4, 0) / 1e4 AS std_dev,
         COUNT(*) AS years_observed,
         CAST(SUM(event_count) AS BIGINT) AS total_events,
         MIN(year) AS first_year, MAX(year) AS last_year
  FROM panel GROUP BY county_fips
)"""

_CENSUS = r"""
census AS (
  SELECT right(GEO_ID, 5) AS county_fips, GEO_ID, GEO_LEVEL, WATER_TRACT, POPUNI, PRED12_PE, PRED3_PE
  FROM census_vulnerability WHERE GEO_LEVEL = 'County'
),
state_means AS (
  SELECT left(county_fips, 2) AS state_fips, AVG(PRED12_PE) AS m12, AVG(PRED3_PE) AS m3
  FROM census GROUP BY 1
),
national_means AS (SELECT AVG(PRED12_PE) AS n12, AVG(PRED3_PE) AS n3 FROM census)"""

STORM_FILE_SELECTION_SQL = "WITH " + _SELECTED + "\nSELECT file_name, file_year, revision, size_bytes, modified_at FROM sel"

STORM_RAW_INGEST_SQL = "WITH " + _SELECTED + "\nSELECT * FROM raw"

INGEST_SUMMARY_SQL = "WITH " + _SELECTED + r""",
per_file AS (
  SELECT SOURCE_FILE AS file_name, COUNT(*) AS n, MIN(FILE_YEAR) AS lo, MAX(FILE_YEAR) AS hi
  FROM raw GROUP BY SOURCE_FILE
)
SELECT s.file_name, s.file_year, COALESCE(p.n, 0) AS row_count, p.lo AS min_file_year, p.hi AS max_file_year
FROM sel s LEFT JOIN per_file p ON p.file_name = s.file_name
UNION ALL
SELECT NULL, NULL, COUNT(*), MIN(FILE_YEAR), MAX(FILE_YEAR) FROM raw"""

CLEAN_STORM_EVENTS_SQL = "WITH " + _CLEAN + "\nSELECT * FROM clean"

INVALID_EVENT_QUARANTINE_SQL = "WITH " + _CLEAN + r"""
SELECT EVENT_ID, SOURCE_FILE, BEGIN_YEARMONTH, BEGIN_DAY, reason FROM dated WHERE reason IS NOT NULL"""

COUNTY_CODE_AUDIT_SQL = "WITH " + _CLEAN + r"""
SELECT STATE_FIPS, CZ_FIPS, CZ_TYPE, st || cz AS co_fips,
       (st || cz BETWEEN '01001' AND '56045' AND NOT starts_with(st || cz, '99')) AS in_range,
       COUNT(*) AS row_count
FROM dated GROUP BY STATE_FIPS, CZ_FIPS, CZ_TYPE, st, cz"""

SEVERE_EVENTS_SQL = "WITH " + _CLEAN + "\nSELECT * FROM severe"

DIRECT_SEVERE_EVENTS_SQL = "WITH " + _CLEAN + "\nSELECT * FROM direct"

EVENT_TYPE_CATALOG_SQL = "WITH " + _CLEAN + r""",
labels AS (
  SELECT DISTINCT EVENT_TYPE,
         replace(replace(translate(lower(EVENT_TYPE), ' -./', '____'), '(', ''), ')', '') || '_severe'
           AS column_name
  FROM direct WHERE EVENT_TYPE IS NOT NULL
)
SELECT EVENT_TYPE, column_name, COUNT(*) OVER (PARTITION BY column_name) > 1 AS clash FROM labels"""

SEVERE_TYPE_COUNTS_SQL = "WITH " + _CLEAN + r"""
SELECT CO_FIPS AS county_fips, EVENT_TYPE, COUNT(*) AS event_count FROM direct GROUP BY CO_FIPS, EVENT_TYPE"""

STATE_YEAR_CASUALTIES_SQL = "WITH " + _CLEAN + r"""
SELECT left(CO_FIPS, 2) AS state_fips, YEAR AS year, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE COALESCE(INJURIES_DIRECT > 0, false) OR COALESCE(INJURIES_INDIRECT > 0, false)
                        OR COALESCE(DEATHS_DIRECT > 0, false) OR COALESCE(DEATHS_INDIRECT > 0, false))
         AS severe_events,
       CAST(SUM(COALESCE(INJURIES_DIRECT, 0) + COALESCE(INJURIES_INDIRECT, 0)) AS BIGINT) AS injuries,
       CAST(SUM(COALESCE(DEATHS_DIRECT, 0) + COALESCE(DEATHS_INDIRECT, 0)) AS BIGINT) AS deaths
FROM clean GROUP BY 1, 2"""

EVENT_TYPE_TRENDS_SQL = "WITH " + _CLEAN + r"""
SELECT EVENT_TYPE, YEAR AS year, COUNT(*) AS event_count, COUNT(DISTINCT CO_FIPS) AS counties,
       CAST(SUM(COALESCE(INJURIES_DIRECT, 0) + COALESCE(INJURIES_INDIRECT, 0)
                + COALESCE(DEATHS_DIRECT, 0) + COALESCE(DEATHS_INDIRECT, 0)) AS BIGINT) AS casualties
FROM severe GROUP BY EVENT_TYPE, YEAR"""

LATE_FILE_ROWS_SQL = "WITH " + _CLEAN + r"""
SELECT FILE_YEAR AS file_year, CAST(year(DATE) AS INTEGER) AS event_year, COUNT(*) AS row_count,
       COUNT(DISTINCT EVENT_ID) AS event_count
FROM valid WHERE year(DATE) < FILE_YEAR GROUP BY 1, 2"""

LATEST_REVISION_UPSERT_SQL = "WITH " + _SELECTED + r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT raw.*, ROW_NUMBER() OVER (
    PARTITION BY EVENT_ID
    ORDER BY regexp_extract(SOURCE_FILE, '_d\d{4}_c(.{8})', 1) DESC, LOAD_TS DESC, SOURCE_FILE DESC) AS rn
  FROM raw
) WHERE rn = 1"""

REVISION_CHANGES_SQL = "WITH " + _SELECTED + r""",
ranked AS (
  SELECT *, regexp_extract(SOURCE_FILE, '_d\d{4}_c(.{8})', 1) AS rev FROM raw
),
multi AS (SELECT EVENT_ID FROM ranked GROUP BY EVENT_ID HAVING COUNT(DISTINCT SOURCE_FILE) >= 2),
old AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY EVENT_ID ORDER BY rev, SOURCE_FILE,
      INJURIES_DIRECT NULLS FIRST, INJURIES_INDIRECT NULLS FIRST, DEATHS_DIRECT NULLS FIRST,
      DEATHS_INDIRECT NULLS FIRST) AS rn FROM ranked) WHERE rn = 1
),
new AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY EVENT_ID ORDER BY rev DESC, SOURCE_FILE DESC,
      INJURIES_DIRECT DESC NULLS LAST, INJURIES_INDIRECT DESC NULLS LAST, DEATHS_DIRECT DESC NULLS LAST,
      DEATHS_INDIRECT DESC NULLS LAST) AS rn FROM ranked) WHERE rn = 1
),
pairs AS (
  SELECT o.EVENT_ID, o.SOURCE_FILE AS old_file, n.SOURCE_FILE AS new_file,
         o.INJURIES_DIRECT AS o1, n.INJURIES_DIRECT AS n1, o.INJURIES_INDIRECT AS o2, n.INJURIES_INDIRECT AS n2,
         o.DEATHS_DIRECT AS o3, n.DEATHS_DIRECT AS n3, o.DEATHS_INDIRECT AS o4, n.DEATHS_INDIRECT AS n4
  FROM old o JOIN new n USING (EVENT_ID) JOIN multi USING (EVENT_ID)
)
SELECT EVENT_ID, 'INJURIES_DIRECT' AS column_name, o1 AS old_value, n1 AS new_value, old_file, new_file
  FROM pairs WHERE o1 IS DISTINCT FROM n1
UNION ALL SELECT EVENT_ID, 'INJURIES_INDIRECT', o2, n2, old_file, new_file FROM pairs WHERE o2 IS DISTINCT FROM n2
UNION ALL SELECT EVENT_ID, 'DEATHS_DIRECT', o3, n3, old_file, new_file FROM pairs WHERE o3 IS DISTINCT FROM n3
UNION ALL SELECT EVENT_ID, 'DEATHS_INDIRECT', o4, n4, old_file, new_file FROM pairs WHERE o4 IS DISTINCT FROM n4"""

DUPLICATE_DELIVERY_REPORT_SQL = "WITH " + _SELECTED + r"""
SELECT SOURCE_FILE, EVENT_ID, COUNT(*) AS copies,
       COUNT(DISTINCT (EPISODE_ID, BEGIN_YEARMONTH, BEGIN_DAY, BEGIN_TIME, STATE, STATE_FIPS, CZ_TYPE, CZ_FIPS,
                       CZ_NAME, EVENT_TYPE, INJURIES_DIRECT, INJURIES_INDIRECT, DEATHS_DIRECT, DEATHS_INDIRECT,
                       DAMAGE_PROPERTY, DAMAGE_CROPS, MAGNITUDE, BEGIN_LAT, BEGIN_LON, EVENT_NARRATIVE, LOAD_TS))
         = 1 AS identical
FROM raw GROUP BY SOURCE_FILE, EVENT_ID HAVING COUNT(*) > 1"""

COUNTY_EPISODES_SQL = "WITH " + _PANEL + "\nSELECT * FROM episodes"

COUNTY_YEAR_PANEL_SQL = "WITH " + _PANEL + "\nSELECT * FROM panel"

COUNTY_FREQUENCY_SQL = "WITH " + _PANEL + r"""
SELECT *, 1 - exp(-lambda_hat) AS prob_at_least_one_event FROM frequency"""

MULTI_COUNTY_EPISODES_SQL = "WITH " + _PANEL + r"""
SELECT episode_id, COUNT(DISTINCT county_fips) AS counties, COUNT(DISTINCT year) AS years,
       MIN(first_date) AS first_date, MAX(first_date) AS last_date,
       CAST(SUM(deaths_direct + deaths_indirect + injuries_direct + injuries_indirect) AS BIGINT) AS casualties
FROM episodes GROUP BY episode_id"""

TOP_FREQUENCY_COUNTIES_SQL = "WITH " + _PANEL + r"""
SELECT state_fips, CAST(rank AS INTEGER) AS rank, county_fips, lambda_hat, total_events FROM (
  SELECT left(county_fips, 2) AS state_fips, county_fips, lambda_hat, total_events,
         ROW_NUMBER() OVER (PARTITION BY left(county_fips, 2)
                            ORDER BY lambda_hat DESC, total_events DESC, county_fips) AS rank
  FROM frequency) WHERE rank <= 5"""

COUNTY_FREQUENCY_RANK_SQL = "WITH " + _PANEL + r"""
SELECT county_fips, lambda_hat, CAST(RANK() OVER (ORDER BY lambda_hat DESC) AS INTEGER) AS rank,
       CASE WHEN COUNT(*) OVER () > 1
            THEN (COUNT(*) OVER (ORDER BY lambda_hat RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  - COUNT(*) OVER (PARTITION BY lambda_hat)) / (COUNT(*) OVER () - 1)
            ELSE 0.0 END AS percentile
FROM frequency"""

STATE_FREQUENCY_GINI_SQL = "WITH " + _PANEL + r"""
SELECT state_fips, COUNT(*) AS counties,
       CASE WHEN SUM(x) <> 0 THEN 2 * SUM(i * x) / (COUNT(*) * SUM(x)) - (COUNT(*) + 1) / COUNT(*) END AS gini
FROM (SELECT left(county_fips, 2) AS state_fips, lambda_hat AS x,
             ROW_NUMBER() OVER (PARTITION BY left(county_fips, 2) ORDER BY lambda_hat) AS i FROM frequency)
GROUP BY state_fips"""

STATE_FREQUENCY_LORENZ_SQL = "WITH " + _PANEL + r"""
SELECT state_fips, CAST(position AS INTEGER) AS position, position / n AS population_share, cum / total AS value_share
FROM (
  SELECT left(county_fips, 2) AS state_fips,
         ROW_NUMBER() OVER w AS position,
         SUM(lambda_hat) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         COUNT(*) OVER (PARTITION BY left(county_fips, 2)) AS n,
         SUM(lambda_hat) OVER (PARTITION BY left(county_fips, 2)) AS total
  FROM frequency WINDOW w AS (PARTITION BY left(county_fips, 2) ORDER BY lambda_hat)
) WHERE total > 0"""

COUNTY_DRY_SPELLS_SQL = "WITH " + _PANEL + r""",
quiet AS (
  SELECT county_fips, year, year - ROW_NUMBER() OVER (PARTITION BY county_fips ORDER BY year) AS run
  FROM panel WHERE event_count = 0
),
runs AS (
  SELECT county_fips, CAST(COUNT(*) AS INTEGER) AS len, MIN(year) AS s, MAX(year) AS e FROM quiet GROUP BY 1, run
),
best AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY county_fips ORDER BY len DESC, s) AS rn FROM runs)
  WHERE rn = 1
),
cur AS (
  SELECT county_fips, MAX(year) FILTER (WHERE event_count > 0) AS last_active FROM panel GROUP BY 1
)
SELECT c.county_fips, CAST(COALESCE(b.len, 0) AS INTEGER) AS longest_gap, b.s AS gap_start, b.e AS gap_end,
       CAST((SELECT MAX(year) FROM panel) - c.last_active AS INTEGER) AS current_gap
FROM cur c LEFT JOIN best b USING (county_fips)"""

COUNTY_RISK_TREND_SQL = "WITH " + _PANEL + r""",
per AS (
  SELECT county_fips,
         CAST(SUM(CASE WHEN year < 2012 THEN 1 ELSE 0 END) AS INTEGER) AS early_years,
         CAST(SUM(CASE WHEN year < 2012 THEN 0 ELSE 1 END) AS INTEGER) AS late_years,
         CAST(SUM(CASE WHEN year < 2012 THEN event_count ELSE 0 END) AS BIGINT) AS early_episodes,
         CAST(SUM(CASE WHEN year < 2012 THEN 0 ELSE event_count END) AS BIGINT) AS late_episodes
  FROM panel GROUP BY county_fips
),
terms AS (
  SELECT county_fips, late_episodes AS k, i,
         exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1)
             + i * ln(p) + (n - i) * ln(1 - p)) AS pmf
  FROM (SELECT county_fips, late_episodes, early_episodes + late_episodes AS n,
               late_years / (early_years + late_years) AS p,
               unnest(generate_series(0, early_episodes + late_episodes)) AS i
        FROM per WHERE early_years > 0 AND late_years > 0)
),
tails AS (
  SELECT county_fips, LEAST(1.0, 2 * LEAST(SUM(pmf) FILTER (WHERE i <= k), SUM(pmf) FILTER (WHERE i >= k))) AS p_value
  FROM terms GROUP BY county_fips
),
rates AS (
  SELECT per.*,
         CASE WHEN early_years > 0 THEN early_episodes / early_years END AS early_rate,
         CASE WHEN late_years > 0 THEN late_episodes / late_years END AS late_rate,
         tails.p_value
  FROM per LEFT JOIN tails USING (county_fips)
)
SELECT county_fips, early_years, late_years, early_episodes, late_episodes, early_rate, late_rate,
       CASE WHEN early_episodes > 0 THEN late_rate / early_rate END AS rate_ratio, p_value,
       CASE WHEN p_value < 0.05 AND late_rate > early_rate THEN 'rising'
            WHEN p_value < 0.05 AND late_rate < early_rate THEN 'falling'
            ELSE 'steady' END AS trend
FROM rates"""

CENSUS_COUNTY_INGEST_SQL = "WITH " + _CENSUS + "\nSELECT * FROM census"

COUNTY_KEY_VIOLATIONS_SQL = "WITH " + _CENSUS + r"""
SELECT county_fips, COUNT(*) AS occurrences FROM census GROUP BY county_fips
HAVING COUNT(*) > 1 OR county_fips IS NULL"""

VULNERABILITY_MEANS_SQL = "WITH " + _CENSUS + r"""
SELECT left(county_fips, 2) AS state_fips, AVG(PRED12_PE) AS pred12_mean, AVG(PRED3_PE) AS pred3_mean,
       COUNT(*) AS counties
FROM census GROUP BY 1
UNION ALL
SELECT NULL, AVG(PRED12_PE), AVG(PRED3_PE), COUNT(*) FROM census"""

_IMPUTED = _PANEL + ",\n" + _CENSUS + r""",
imputed AS (
  SELECT p.*, left(p.county_fips, 2) AS state_fips, c.POPUNI, c.PRED12_PE, c.PRED3_PE,
         CASE WHEN c.PRED12_PE IS NOT NULL THEN c.PRED12_PE
              WHEN s.state_fips IS NOT NULL THEN s.m12 ELSE n.n12 END AS PRED12_PE_imputed,
         CASE WHEN c.PRED3_PE IS NOT NULL THEN c.PRED3_PE
              WHEN s.state_fips IS NOT NULL THEN s.m3 ELSE n.n3 END AS PRED3_PE_imputed
  FROM panel p LEFT JOIN census c ON c.county_fips = p.county_fips
  LEFT JOIN state_means s ON s.state_fips = left(p.county_fips, 2)
  CROSS JOIN national_means n
),
intensity AS (
  SELECT county_fips, year,
         CAST(total_deaths_direct + total_deaths_indirect + total_injuries_direct + total_injuries_indirect
              AS BIGINT) AS casualties,
         CASE WHEN POPUNI <> 0 THEN (total_deaths_direct + total_deaths_indirect + total_injuries_direct
              + total_injuries_indirect) / CAST(POPUNI AS DOUBLE) * 1000 END AS casualty_rate,
         PRED12_PE_imputed + PRED3_PE_imputed AS vulnerability_rate
  FROM imputed WHERE POPUNI IS NOT NULL
)"""

VULNERABILITY_IMPUTATION_SQL = "WITH " + _IMPUTED + r"""
SELECT county_fips, year, state_fips, POPUNI, PRED12_PE, PRED3_PE, PRED12_PE_imputed, PRED3_PE_imputed
FROM imputed"""

CASUALTY_INTENSITY_SQL = "WITH " + _IMPUTED + r"""
SELECT *, casualty_rate * (1 + vulnerability_rate / 100.0) AS intensity FROM intensity"""

SEVERITY_SAMPLE_SQL = "WITH " + _IMPUTED + r"""
SELECT county_fips, year, casualty_rate * (1 + vulnerability_rate / 100.0) AS intensity FROM intensity
WHERE casualty_rate * (1 + vulnerability_rate / 100.0) > 0"""

STREAM_COUNTY_YEAR_COUNTS_SQL = "WITH " + _CLEAN + r"""
SELECT CO_FIPS AS county_fips, YEAR AS year, COUNT(*) AS severe_events, COUNT(DISTINCT EPISODE_ID) AS episodes,
       CAST(SUM(COALESCE(INJURIES_DIRECT, 0) + COALESCE(INJURIES_INDIRECT, 0)
                + COALESCE(DEATHS_DIRECT, 0) + COALESCE(DEATHS_INDIRECT, 0)) AS BIGINT) AS casualties
FROM severe GROUP BY CO_FIPS, YEAR"""

ALL = {
    "storm_file_selection": STORM_FILE_SELECTION_SQL,
    "storm_raw_ingest": STORM_RAW_INGEST_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "clean_storm_events": CLEAN_STORM_EVENTS_SQL,
    "invalid_event_quarantine": INVALID_EVENT_QUARANTINE_SQL,
    "county_code_audit": COUNTY_CODE_AUDIT_SQL,
    "severe_events": SEVERE_EVENTS_SQL,
    "direct_severe_events": DIRECT_SEVERE_EVENTS_SQL,
    "event_type_catalog": EVENT_TYPE_CATALOG_SQL,
    "severe_type_counts": SEVERE_TYPE_COUNTS_SQL,
    "state_year_casualties": STATE_YEAR_CASUALTIES_SQL,
    "event_type_trends": EVENT_TYPE_TRENDS_SQL,
    "late_file_rows": LATE_FILE_ROWS_SQL,
    "latest_revision_upsert": LATEST_REVISION_UPSERT_SQL,
    "revision_changes": REVISION_CHANGES_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "county_episodes": COUNTY_EPISODES_SQL,
    "county_year_panel": COUNTY_YEAR_PANEL_SQL,
    "county_frequency": COUNTY_FREQUENCY_SQL,
    "multi_county_episodes": MULTI_COUNTY_EPISODES_SQL,
    "top_frequency_counties": TOP_FREQUENCY_COUNTIES_SQL,
    "county_frequency_rank": COUNTY_FREQUENCY_RANK_SQL,
    "state_frequency_gini": STATE_FREQUENCY_GINI_SQL,
    "state_frequency_lorenz": STATE_FREQUENCY_LORENZ_SQL,
    "county_dry_spells": COUNTY_DRY_SPELLS_SQL,
    "county_risk_trend": COUNTY_RISK_TREND_SQL,
    "census_county_ingest": CENSUS_COUNTY_INGEST_SQL,
    "county_key_violations": COUNTY_KEY_VIOLATIONS_SQL,
    "vulnerability_means": VULNERABILITY_MEANS_SQL,
    "vulnerability_imputation": VULNERABILITY_IMPUTATION_SQL,
    "casualty_intensity": CASUALTY_INTENSITY_SQL,
    "severity_sample": SEVERITY_SAMPLE_SQL,
    # The streams end in the same tables as their batch counterparts.
    "stream_event_cleaning": CLEAN_STORM_EVENTS_SQL,
    "stream_latest_revision": LATEST_REVISION_UPSERT_SQL,
    "stream_county_year_counts": STREAM_COUNTY_YEAR_COUNTS_SQL,
}
