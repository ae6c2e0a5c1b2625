"""Reference SQL (DuckDB dialect) stating the result of the queries that plain SQL can state.

Each constant is one query over the raw feed tables, registered as views under their
table names.  The tests run them in DuckDB and compare with the Spark jobs; the SQL
is written separately from the Spark code so that both must agree on the rules.
Queries whose result is open (surrogate key assignment, estimates, models, text
layout) have no reference SQL.
"""

from __future__ import annotations

from caseledger.functions.times import ISO, US

# -- expression helpers -------------------------------------------------------------------

NUMBER_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _num(x: str) -> str:
    """Text to bigint when it is a plain number, truncated toward zero; else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') "
            f"THEN TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS BIGINT) END)")


def _whole(x: str) -> str:
    """A double to bigint toward zero; NULL and NaN give NULL."""
    return f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL ELSE TRY_CAST(trunc({x}) AS BIGINT) END)"


def _z(x: str) -> str:
    return f"coalesce({x}, 0)"


def _ts(x: str, formats: tuple[str, ...]) -> str:
    """Text to a UTC timestamp without zone, trying the named layouts in order."""
    iso, us = ISO, US

    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({x}, '{pattern}', {i})"

    parts = []
    if "compact" in formats:
        parts.append(f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try(make_timestamp("
                     f"CAST(substr({x}, 1, 4) AS BIGINT), CAST(substr({x}, 5, 2) AS BIGINT), "
                     f"CAST(substr({x}, 7, 2) AS BIGINT), 0, 0, 0)) END)")
    if "iso_time" in formats or "iso_date" in formats:
        frac = f"rpad(substr({g(iso, 7)}, 2, 6), 6, '0')"
        local = (f"(try(make_timestamp(CAST({g(iso, 1)} AS BIGINT), CAST({g(iso, 2)} AS BIGINT), "
                 f"CAST({g(iso, 3)} AS BIGINT), coalesce(TRY_CAST({g(iso, 4)} AS BIGINT), 0), "
                 f"coalesce(TRY_CAST({g(iso, 5)} AS BIGINT), 0), coalesce(TRY_CAST({g(iso, 6)} AS BIGINT), 0))) "
                 f"+ to_microseconds(coalesce(TRY_CAST(nullif({frac}, '000000') AS BIGINT), 0)))")
        zone = g(iso, 8)
        digits = f"regexp_replace({zone}, '[^0-9]', '', 'g')"
        offset = (f"((CASE WHEN starts_with({zone}, '-') THEN -1 ELSE 1 END) * "
                  f"(TRY_CAST(substr({digits}, 1, 2) AS BIGINT) * 3600 + "
                  f"coalesce(TRY_CAST(nullif(substr({digits}, 3, 2), '') AS BIGINT), 0) * 60))")
        shifted = f"(CASE WHEN {zone} IN ('', 'Z') THEN {local} ELSE {local} - to_seconds({offset}) END)"
        chosen = shifted if "iso_time" in formats else f"(CASE WHEN {g(iso, 4)} = '' THEN {local} END)"
        parts.append(f"(CASE WHEN regexp_matches({x}, '{iso}') THEN {chosen} END)")
    if "us_time" in formats or "us_date" in formats:
        year = f"CAST({g(us, 3)} AS BIGINT)"
        year = f"(CASE WHEN {year} < 100 THEN {year} + 2000 ELSE {year} END)"
        value = (f"try(make_timestamp({year}, CAST({g(us, 1)} AS BIGINT), CAST({g(us, 2)} AS BIGINT), "
                 f"coalesce(TRY_CAST({g(us, 4)} AS BIGINT), 0), coalesce(TRY_CAST({g(us, 5)} AS BIGINT), 0), 0))")
        chosen = value if "us_time" in formats else f"(CASE WHEN {g(us, 4)} = '' THEN {value} END)"
        parts.append(f"(CASE WHEN regexp_matches({x}, '{us}') THEN {chosen} END)")
    return f"CAST(coalesce({', '.join(parts)}) AS TIMESTAMP)"


ALL = ("compact", "iso_date", "iso_time", "us_date", "us_time")

FEED_OF_PATH = """(CASE WHEN NOT (suffix(path, '.json') AND NOT contains(path, 'VSWorkspaceState')) THEN NULL
      WHEN contains(path, 'enigma-jhu') THEN 'province'
      WHEN contains(path, 'rearc-covid-19-testing-data') THEN 'testing'
      WHEN contains(path, 'rearc-covid-19-world-cases-deaths-testing') THEN 'series' END)"""

UNQUOTE = ("list_transform(regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1), "
           "lambda f: nullif(CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND suffix(f, '\"') "
           "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END, ''))")

WORLD_COUNTS = ["conf_cases", "new_conf_cases", "total_conf", "act_cases", "critical_cases",
                "new_deaths", "total_deaths", "new_recov", "total_recov"]
US_COUNTS = ["conf_cases", "conf_cases_incr", "death", "death_incr", "hospitalized", "hospital_incr"]
WORLD_COLS = ", ".join(["country", "state", *WORLD_COUNTS, "date"])
US_COLS = ", ".join(["date", "state", *US_COUNTS])


def _out_of_range(counts: list[str]) -> str:
    return " OR ".join(f"coalesce({c} NOT BETWEEN -2147483648 AND 2147483647, false)" for c in counts)


def _cast_int(cols: list[str], counts: list[str]) -> str:
    return ", ".join(f"CAST({c} AS INTEGER) AS {c}" if c in counts else c for c in cols)


# -- shared CTEs -------------------------------------------------------------------------------

CSV_CTES = f"""
csv_lines AS (
  SELECT archive, member, line_no, line, {UNQUOTE} AS fields
  FROM archive_lines WHERE suffix(member, '.csv')),
csv_headers AS (SELECT archive, member, fields AS header FROM csv_lines WHERE line_no = 1),
csv_data AS (
  SELECT d.archive, d.member, d.line_no, h.header, d.fields
  FROM csv_lines d JOIN csv_headers h ON d.archive = h.archive AND d.member = h.member
  WHERE d.line_no > 1 AND d.line <> '')"""


def _by_name(name: str) -> str:
    return f"fields[list_position(header, '{name}')] AS {name}"


US_COUNTY_COLUMNS = ["county_fips", "county_name", "state_name", "state_fips", "date", "confirmed",
                     "deaths", "lat", "long"]
SNAPSHOT_COLUMNS = ["country", "total_cases", "new_cases", "total_deaths", "new_deaths",
                    "total_recovered", "active_cases", "serious_critical_cases"]

UNION_CTE = f"""
us_rows AS (
  SELECT archive, member, line_no, {', '.join(_by_name(c) for c in US_COUNTY_COLUMNS)}
  FROM csv_data WHERE contains(member, 'USAFacts')),
snapshot_rows AS (
  SELECT archive, member, line_no, {', '.join(_by_name(c) for c in SNAPSHOT_COLUMNS)}
  FROM csv_data WHERE NOT contains(member, 'USAFacts') AND contains(member, 'worldometer'))"""

API_CTES = f"""
api_docs AS (
  SELECT doc_id, body FROM api_documents
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.Countries') = 'ARRAY'),
api_pos AS (
  SELECT doc_id, body, unnest(range(CAST(json_array_length(body, '$.Countries') AS BIGINT))) AS position
  FROM api_docs),
api_elements AS (
  SELECT doc_id, CAST(position AS INTEGER) AS position,
         json_extract(body, '$.Countries[' || position || ']') AS e
  FROM api_pos),
api_flat AS (
  SELECT doc_id, position,
         json_extract_string(e, '$.Country') AS Country,
         json_extract_string(e, '$.CountryCode') AS CountryCode,
         json_extract_string(e, '$.Slug') AS Slug,
         {_num("json_extract_string(e, '$.NewConfirmed')")} AS NewConfirmed,
         {_num("json_extract_string(e, '$.TotalConfirmed')")} AS TotalConfirmed,
         {_num("json_extract_string(e, '$.NewDeaths')")} AS NewDeaths,
         {_num("json_extract_string(e, '$.TotalDeaths')")} AS TotalDeaths,
         {_num("json_extract_string(e, '$.NewRecovered')")} AS NewRecovered,
         {_num("json_extract_string(e, '$.TotalRecovered')")} AS TotalRecovered,
         json_extract_string(e, '$.Date') AS Date
  FROM api_elements)"""

NORMALIZED_API = f"""
  SELECT Country AS country, CAST(NULL AS VARCHAR) AS state, TotalConfirmed - NewConfirmed AS conf_cases,
         NewConfirmed AS new_conf_cases, TotalConfirmed AS total_conf, CAST(0 AS BIGINT) AS act_cases,
         CAST(0 AS BIGINT) AS critical_cases, NewDeaths AS new_deaths, TotalDeaths AS total_deaths,
         NewRecovered AS new_recov, TotalRecovered AS total_recov, {_ts('Date', ('iso_time',))} AS date
  FROM api_flat"""

NORMALIZED_PROVINCE = f"""
  SELECT country_region AS country, province_state AS state, {_z(_whole('confirmed'))} AS conf_cases,
         CAST(0 AS BIGINT) AS new_conf_cases, {_z(_whole('confirmed'))} AS total_conf,
         {_z(_whole('active'))} AS act_cases, CAST(0 AS BIGINT) AS critical_cases,
         CAST(0 AS BIGINT) AS new_deaths, {_z(_whole('deaths'))} AS total_deaths,
         CAST(0 AS BIGINT) AS new_recov, {_z(_whole('recovered'))} AS total_recov,
         {_ts('last_update', ALL)} AS date"""

NORMALIZED_SERIES = f"""
  SELECT location AS country, CAST(NULL AS VARCHAR) AS state,
         {_z(_whole('total_cases - new_cases'))} AS conf_cases, {_z(_whole('new_cases'))} AS new_conf_cases,
         {_z(_whole('total_cases'))} AS total_conf, CAST(0 AS BIGINT) AS act_cases,
         CAST(0 AS BIGINT) AS critical_cases, {_z(_whole('new_deaths'))} AS new_deaths,
         {_z(_whole('total_deaths'))} AS total_deaths, CAST(0 AS BIGINT) AS new_recov,
         CAST(0 AS BIGINT) AS total_recov, {_ts('date', ('iso_date',))} AS date"""

NORMALIZED_TESTING = f"""
  SELECT {_ts('date', ('compact', 'iso_date'))} AS date, state,
         {_z(_num('positive'))} AS conf_cases, {_z(_num('positiveIncrease'))} AS conf_cases_incr,
         {_z(_num('death'))} AS death, {_z(_num('deathIncrease'))} AS death_incr,
         {_z(_num('hospitalized'))} AS hospitalized, {_z(_num('hospitalizedIncrease'))} AS hospital_incr"""

NORMALIZED_US_COUNTS = f"""
  SELECT {_ts('date', ('iso_date', 'us_date'))} AS date, state_name AS state,
         {_z(_num('confirmed'))} AS conf_cases, CAST(0 AS BIGINT) AS conf_cases_incr,
         {_z(_num('deaths'))} AS death, CAST(0 AS BIGINT) AS death_incr,
         CAST(0 AS BIGINT) AS hospitalized, CAST(0 AS BIGINT) AS hospital_incr
  FROM us_rows"""

NORMALIZED_SNAPSHOT = f"""
  SELECT country, CAST(NULL AS VARCHAR) AS state,
         {_z(_num('total_cases') + ' - ' + _z(_num('new_cases')))} AS conf_cases,
         {_z(_num('new_cases'))} AS new_conf_cases, {_z(_num('total_cases'))} AS total_conf,
         {_z(_num('active_cases'))} AS act_cases, {_z(_num('serious_critical_cases'))} AS critical_cases,
         {_z(_num('new_deaths'))} AS new_deaths, {_z(_num('total_deaths'))} AS total_deaths,
         CAST(0 AS BIGINT) AS new_recov, {_z(_num('total_recovered'))} AS total_recov,
         TIMESTAMP '2019-05-22 00:27:53' AS date
  FROM snapshot_rows"""

WORLD_REASON = f"""(CASE WHEN length(country) > 45 THEN 'country_too_long'
      WHEN length(state) > 45 THEN 'state_too_long'
      WHEN {_out_of_range(WORLD_COUNTS)} THEN 'count_out_of_range' END)"""
US_REASON = f"""(CASE WHEN length(state) > 64 THEN 'state_too_long'
      WHEN {_out_of_range(US_COUNTS)} THEN 'count_out_of_range' END)"""

CANDIDATE_CTES = f"""WITH {API_CTES.strip()},
{CSV_CTES.strip()},
{UNION_CTE.strip()},
routed AS (SELECT path, {FEED_OF_PATH} AS feed FROM object_listing),
world_candidates AS (
  SELECT 'api' AS feed, * FROM ({NORMALIZED_API})
  UNION ALL SELECT 'province', * FROM ({NORMALIZED_PROVINCE}
    FROM province_reports WHERE path IN (SELECT path FROM routed WHERE feed = 'province'))
  UNION ALL SELECT 'series', * FROM ({NORMALIZED_SERIES}
    FROM country_series WHERE path IN (SELECT path FROM routed WHERE feed = 'series'))
  UNION ALL SELECT 'snapshot', * FROM ({NORMALIZED_SNAPSHOT})),
world_tagged AS (SELECT {WORLD_REASON} AS reason, * FROM world_candidates),
us_candidates AS (
  SELECT 'testing' AS feed, * FROM ({NORMALIZED_TESTING}
    FROM state_testing WHERE path IN (SELECT path FROM routed WHERE feed = 'testing'))
  UNION ALL SELECT 'us_counts', * FROM ({NORMALIZED_US_COUNTS})),
us_tagged AS (SELECT {US_REASON} AS reason, * FROM us_candidates),
stg_world AS (SELECT {_cast_int(WORLD_COLS.split(', '), WORLD_COUNTS)} FROM world_tagged WHERE reason IS NULL),
stg_us AS (SELECT {_cast_int(US_COLS.split(', '), US_COUNTS)} FROM us_tagged WHERE reason IS NULL)"""

# -- sources -----------------------------------------------------------------------------------

EXPLODE_ENVELOPE = f"WITH {API_CTES.strip()}\nSELECT * FROM api_flat"

SCAN_PREFIXES = """
SELECT path, CASE
    WHEN starts_with(path, 's3://open-case-lake/enigma-jhu/json') THEN 's3://open-case-lake/enigma-jhu/json'
    WHEN starts_with(path, 's3://open-case-lake/rearc-covid-19-testing-data/json') THEN 's3://open-case-lake/rearc-covid-19-testing-data/json'
    WHEN starts_with(path, 's3://open-case-lake/rearc-covid-19-world-cases-deaths-testing/json') THEN 's3://open-case-lake/rearc-covid-19-world-cases-deaths-testing/json'
  END AS prefix, size_bytes, modified_at
FROM object_listing
WHERE starts_with(path, 's3://open-case-lake/enigma-jhu/json')
   OR starts_with(path, 's3://open-case-lake/rearc-covid-19-testing-data/json')
   OR starts_with(path, 's3://open-case-lake/rearc-covid-19-world-cases-deaths-testing/json')"""

SCAN_RECURSIVE = f"""
SELECT path, size_bytes FROM ({SCAN_PREFIXES})
WHERE suffix(path, '.json') AND NOT contains(path, 'VSWorkspaceState')"""

ROUTE_BY_PATH = f"SELECT path, {FEED_OF_PATH} AS feed FROM object_listing"

SCAN_CSV_BY_HEADER = f"""WITH {CSV_CTES.strip()}
SELECT archive, member, line_no, header[i] AS column_name, fields[i] AS value
FROM csv_data, range(1, len(header) + 1) t(i)"""

UNION_BY_NAME = f"""WITH {CSV_CTES.strip()}, {UNION_CTE.strip()}
SELECT * FROM us_rows"""

FETCH_RETRY_SUMMARY = """
SELECT url, count(*) AS fetches, count(*) FILTER (WHERE status = 200) AS succeeded,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status >= 500) AS server_errors,
       count(*) FILTER (WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                        AND json_type(body, '$.Countries') = 'ARRAY') AS usable,
       max(attempt) AS max_attempt, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM api_documents GROUP BY url"""

# -- normalisers (whole tables) ------------------------------------------------------------------

NORMALIZE_API_SUMMARY = f"WITH {API_CTES.strip()}\n{NORMALIZED_API}"
NORMALIZE_PROVINCE_REPORT = f"{NORMALIZED_PROVINCE}\nFROM province_reports"
NORMALIZE_COUNTRY_SERIES = f"{NORMALIZED_SERIES}\nFROM country_series"
NORMALIZE_STATE_TESTING = f"{NORMALIZED_TESTING}\nFROM state_testing"
NORMALIZE_US_COUNTS = f"WITH {CSV_CTES.strip()}, {UNION_CTE.strip()}\n{NORMALIZED_US_COUNTS}"
NORMALIZE_WORLD_SNAPSHOT = f"WITH {CSV_CTES.strip()}, {UNION_CTE.strip()}\n{NORMALIZED_SNAPSHOT}"

PARSE_TESTING_NUMBERS = f"""
SELECT path, line_no, column_name, raw, {_num('raw')} AS value
FROM (UNPIVOT (SELECT path, line_no, positive, negative, positiveIncrease, death, deathIncrease,
                      hospitalized, hospitalizedIncrease, totalTestResults FROM state_testing)
      ON positive, negative, positiveIncrease, death, deathIncrease, hospitalized,
         hospitalizedIncrease, totalTestResults
      INTO NAME column_name VALUE raw)
UNION ALL
SELECT path, line_no, c AS column_name, NULL AS raw, NULL AS value
FROM state_testing, (VALUES ('positive'), ('negative'), ('positiveIncrease'), ('death'),
     ('deathIncrease'), ('hospitalized'), ('hospitalizedIncrease'), ('totalTestResults')) v(c)
WHERE CASE c WHEN 'positive' THEN positive WHEN 'negative' THEN negative
             WHEN 'positiveIncrease' THEN positiveIncrease WHEN 'death' THEN death
             WHEN 'deathIncrease' THEN deathIncrease WHEN 'hospitalized' THEN hospitalized
             WHEN 'hospitalizedIncrease' THEN hospitalizedIncrease
             ELSE totalTestResults END IS NULL"""

PARSE_REPORT_TIMES = f"""
SELECT last_update, count(*) AS rows, {_ts('last_update', ALL)} AS parsed
FROM province_reports WHERE last_update IS NOT NULL GROUP BY last_update"""

DATED_LINES = f"""
dated AS (
  SELECT 'province' AS feed, path, line_no, last_update AS raw FROM province_reports
  UNION ALL SELECT 'testing', path, line_no, date FROM state_testing
  UNION ALL SELECT 'series', path, line_no, date FROM country_series),
parsed AS (SELECT *, {_ts('raw', ALL)} AS ts FROM dated)"""

QUARANTINE_BAD_DATES = f"""WITH {DATED_LINES.strip()}
SELECT DISTINCT feed, path, line_no, raw FROM parsed WHERE ts IS NULL"""

LATE_ARRIVING_ROWS = f"""WITH {DATED_LINES.strip()},
lagged AS (
  SELECT p.feed, p.path, o.modified_at,
         CAST(timezone('UTC', o.modified_at) AS DATE) - CAST(p.ts AS DATE) AS lag
  FROM parsed p JOIN object_listing o ON p.path = o.path)
SELECT path, feed, modified_at, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY path, feed, modified_at HAVING count(*) FILTER (WHERE lag > 7) > 0"""

FEED_FRESHNESS = f"""WITH {DATED_LINES.strip()},
routed AS (SELECT path, modified_at, {FEED_OF_PATH} AS feed FROM object_listing),
objs AS (SELECT feed, count(*) AS objects, max(modified_at) AS latest_write FROM routed
         WHERE feed IS NOT NULL GROUP BY feed),
lines AS (SELECT p.feed, count(*) AS rows, max(CAST(p.ts AS DATE)) AS latest_data_day
          FROM parsed p JOIN routed r ON p.path = r.path AND p.feed = r.feed GROUP BY p.feed),
feeds AS (SELECT * FROM (VALUES ('province'), ('testing'), ('series')) v(feed))
SELECT f.feed, coalesce(o.objects, 0) AS objects, coalesce(l.rows, 0) AS rows, l.latest_data_day,
       o.latest_write
FROM feeds f LEFT JOIN objs o ON f.feed = o.feed LEFT JOIN lines l ON f.feed = l.feed"""

# -- conform, ingest and staging ---------------------------------------------------------------

CONFORM_WORLD_ROWS = f"""{CANDIDATE_CTES}
SELECT feed, reason, {WORLD_COLS} FROM world_tagged WHERE reason IS NOT NULL"""
CONFORM_US_ROWS = f"""{CANDIDATE_CTES}
SELECT feed, reason, {US_COLS} FROM us_tagged WHERE reason IS NOT NULL"""
STAGE_WORLD = f"{CANDIDATE_CTES}\nSELECT * FROM stg_world"
STAGE_US = f"{CANDIDATE_CTES}\nSELECT * FROM stg_us"
INGEST_API_SUMMARY = f"""{CANDIDATE_CTES}
SELECT {_cast_int(WORLD_COLS.split(', '), WORLD_COUNTS)} FROM world_tagged WHERE reason IS NULL AND feed = 'api'"""

_REPORT = """SELECT f.feed, f.target_table,
       CAST(coalesce(sum(CASE WHEN t.reason IS NULL THEN 1 END), 0) AS BIGINT) AS rows_appended,
       CAST(coalesce(sum(CASE WHEN t.reason IS NOT NULL THEN 1 END), 0) AS BIGINT) AS rows_rejected
FROM (VALUES {values}) f(feed, source_feed, target_table)
LEFT JOIN (SELECT feed, reason FROM world_tagged UNION ALL SELECT feed, reason FROM us_tagged) t
  ON t.feed = f.source_feed
GROUP BY f.feed, f.target_table"""
INGEST_OBJECT_STORE_FEEDS = CANDIDATE_CTES + "\n" + _REPORT.format(
    values="('province', 'province', 'stg_world'), ('testing', 'testing', 'stg_us'), ('series', 'series', 'stg_world')")
INGEST_ARCHIVE_FEEDS = CANDIDATE_CTES + "\n" + _REPORT.format(
    values="('us_counts', 'us_counts', 'stg_us'), ('world_snapshot', 'snapshot', 'stg_world')")

DIMENSION_SQL = {
    "dim_world_confirmed": "SELECT country, conf_cases, new_conf_cases, total_conf, date AS date_conf FROM stg_world",
    "dim_world_active": "SELECT state, country, act_cases, critical_cases, date AS date_ser FROM stg_world",
    "dim_world_deaths": "SELECT total_deaths, new_deaths, date AS date_deaths FROM stg_world",
    "dim_world_recovered": "SELECT total_recov, date AS date_recov FROM stg_world",
    "dim_us_confirmed": "SELECT date AS date_conf, state, conf_cases, conf_cases_incr FROM stg_us",
    "dim_us_deaths": "SELECT date AS date_death, death, death_incr FROM stg_us",
    "dim_us_hospital": "SELECT date AS date_hosp, hospitalized, hospital_incr FROM stg_us",
}
DIMENSION_ORACLES = {name: f"{CANDIDATE_CTES}\n{sql}" for name, sql in DIMENSION_SQL.items()}

STAR_JOIN_WORLD = f"""{CANDIDATE_CTES}
SELECT country, state, conf_cases, new_conf_cases, total_conf, act_cases, critical_cases, new_deaths,
       total_deaths, total_recov, date FROM stg_world"""
STAR_JOIN_US = f"{CANDIDATE_CTES}\nSELECT * FROM stg_us"

LOAD_STAR_WORLD = f"""{CANDIDATE_CTES}
SELECT t.table_name, (SELECT count(*) FROM stg_world) AS row_count
FROM (VALUES ('dim_world_confirmed'), ('dim_world_active'), ('dim_world_deaths'),
             ('dim_world_recovered'), ('fact_world')) t(table_name)"""
LOAD_STAR_US = f"""{CANDIDATE_CTES}
SELECT t.table_name, (SELECT count(*) FROM stg_us) AS row_count
FROM (VALUES ('dim_us_confirmed'), ('dim_us_deaths'), ('dim_us_hospital'), ('fact_us')) t(table_name)"""

_DUP_KEYS = {
    "dim_world_confirmed": "country, conf_cases, new_conf_cases, total_conf, date_conf",
    "dim_world_active": "state, country, act_cases, critical_cases, date_ser",
    "dim_world_deaths": "total_deaths, new_deaths, date_deaths",
    "dim_world_recovered": "total_recov, date_recov",
    "dim_us_confirmed": "date_conf, state, conf_cases, conf_cases_incr",
    "dim_us_deaths": "date_death, death, death_incr",
    "dim_us_hospital": "date_hosp, hospitalized, hospital_incr",
}
_AUDIT_PARTS = ["SELECT 'stg_world' AS table_name, 'not_empty' AS check_name, count(*) AS observed, "
                "count(*) >= 1 AS passed FROM stg_world",
                "SELECT 'stg_us', 'not_empty', count(*), count(*) >= 1 FROM stg_us"]
for _name, _keys in _DUP_KEYS.items():
    _AUDIT_PARTS.append(f"SELECT '{_name}', 'not_empty', count(*), count(*) >= 1 FROM ({DIMENSION_SQL[_name]})")
    _AUDIT_PARTS.append(
        f"SELECT '{_name}', 'duplicates', CAST(coalesce(sum(n), 0) AS BIGINT), coalesce(sum(n), 0) <= 1 "
        f"FROM (SELECT count(*) AS n FROM ({DIMENSION_SQL[_name]}) GROUP BY {_keys} HAVING count(*) > 1)")
AUDIT_WAREHOUSE = f"{CANDIDATE_CTES}\n" + "\nUNION ALL ".join(_AUDIT_PARTS)

_PK = {"dim_world_confirmed": "date_conf", "dim_world_active": "date_ser", "dim_world_deaths": "date_deaths",
       "dim_world_recovered": "date_recov", "dim_us_confirmed": "date_conf", "dim_us_deaths": "date_death",
       "dim_us_hospital": "date_hosp"}
CHECK_PRIMARY_KEYS = f"{CANDIDATE_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS rows FROM ({DIMENSION_SQL[t]}) "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1" for t, k in _PK.items())

_FK_PAIRS = [("fact_world.date_conf", "dim_world_confirmed.date_conf"),
             ("fact_world.date_ser", "dim_world_active.date_ser"),
             ("fact_world.date_deaths", "dim_world_deaths.date_deaths"),
             ("fact_world.date_recov", "dim_world_recovered.date_recov"),
             ("fact_us.date_conf", "dim_us_confirmed.date_conf"),
             ("fact_us.date_death", "dim_us_deaths.date_death"),
             ("fact_us.date_hosp", "dim_us_hospital.date_hosp")]
_FK_PARTS = [f"SELECT '{c}' AS child, '{p}' AS parent, CAST(0 AS BIGINT) AS orphan_keys, "
             f"CAST(0 AS BIGINT) AS orphan_rows" for c, p in _FK_PAIRS]
for _table in ["province_reports", "state_testing", "country_series"]:
    _FK_PARTS.append(
        f"SELECT '{_table}.path', 'object_listing.path', count(DISTINCT path), count(*) FROM {_table} "
        f"WHERE path IS NOT NULL AND path NOT IN (SELECT path FROM object_listing WHERE path IS NOT NULL)")
CHECK_FOREIGN_KEYS = "\nUNION ALL ".join(_FK_PARTS)

EXPORT_STAGING_JSONL = f"""{CANDIDATE_CTES}
SELECT country, state, {', '.join(WORLD_COUNTS)}, epoch_ms(date) AS date FROM stg_world"""

INCREMENTAL_REFRESH_WORLD = f"""{CANDIDATE_CTES}
SELECT {_cast_int(WORLD_COLS.split(', '), WORLD_COUNTS)} FROM world_tagged
WHERE reason IS NULL AND feed IN ('province', 'series')"""
INCREMENTAL_REFRESH_US = f"""{CANDIDATE_CTES}
SELECT {_cast_int(US_COLS.split(', '), US_COUNTS)} FROM us_tagged WHERE reason IS NULL AND feed = 'testing'"""

# -- quality and profiling ---------------------------------------------------------------------

DUPLICATE_GROUPS = """
SELECT path, line_no, country_region, province_state, admin2, last_update, confirmed, deaths, recovered,
       active, latitude, longitude, combined_key, count(*) AS copies
FROM province_reports GROUP BY ALL HAVING count(*) > 1"""

_RAW_COLUMNS = {
    "api_documents": ["doc_id", "url", "fetched_at", "status", "attempt", "body"],
    "object_listing": ["path", "size_bytes", "modified_at", "etag"],
    "province_reports": ["path", "line_no", "country_region", "province_state", "admin2", "last_update",
                         "confirmed", "deaths", "recovered", "active", "latitude", "longitude", "combined_key"],
    "state_testing": ["path", "line_no", "date", "state", "positive", "negative", "positiveIncrease", "death",
                      "deathIncrease", "hospitalized", "hospitalizedIncrease", "totalTestResults", "fips",
                      "dataQualityGrade"],
    "country_series": ["path", "line_no", "iso_code", "continent", "location", "date", "total_cases",
                       "new_cases", "total_deaths", "new_deaths", "population"],
    "archive_lines": ["archive", "member", "line_no", "line"],
}
_DOUBLES = {"confirmed", "deaths", "recovered", "active", "latitude", "longitude", "total_cases",
            "new_cases", "total_deaths", "new_deaths"}
PROFILE_NULLS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, (SELECT count(*) FROM {t}) AS rows, "
    + (f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS missing FROM {t}" if c in _DOUBLES
       and t in ("province_reports", "country_series")
       else f"count(*) FILTER (WHERE {c} IS NULL) AS missing FROM {t}")
    for t, cols in _RAW_COLUMNS.items() for c in cols)

_SPARK_TYPE = ("CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' "
               "WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' "
               "WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END")
PROFILE_SCHEMA = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i + 1} AS position, '{c}' AS column_name, "
    f"(SELECT {_SPARK_TYPE} FROM (DESCRIBE {t}) WHERE column_name = '{c}') AS data_type, "
    f"count({c}) AS non_null, count(*) AS rows FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for i, c in enumerate(cols))

# -- series analytics --------------------------------------------------------------------------

DAY_TOTALS = f"""
day_totals AS (
  SELECT location, day, {_whole('t')} AS total_cases FROM (
    SELECT location, CAST({_ts('date', ('iso_date',))} AS DATE) AS day,
           max(CASE WHEN NOT isnan(total_cases) THEN total_cases END) AS t
    FROM country_series GROUP BY ALL)
  WHERE day IS NOT NULL AND t IS NOT NULL),
daily AS (
  SELECT location, day, total_cases, lag(day) OVER w AS previous_day,
         total_cases - lag(total_cases) OVER w AS new_cases
  FROM day_totals WINDOW w AS (PARTITION BY location ORDER BY day))"""

DAILY_NEW_CASES = f"WITH {DAY_TOTALS.strip()}\nSELECT * FROM daily"

ROLLING_7DAY = f"""WITH {DAY_TOTALS.strip()}
SELECT location, day, avg(new_cases) OVER w AS avg_7d, CAST(count(new_cases) OVER w AS INTEGER) AS days_used
FROM daily WINDOW w AS (PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

_NOT_AGG_TOTALS = DAY_TOTALS.replace("FROM country_series GROUP BY ALL",
                                     "FROM country_series WHERE NOT coalesce(starts_with(iso_code, 'OWID_'), false) GROUP BY ALL")
LATEST = f"""{_NOT_AGG_TOTALS.strip()},
latest AS (SELECT location, max(day) AS latest_day, arg_max(total_cases, day) AS total_cases
           FROM day_totals GROUP BY location)"""

TOP_COUNTRIES = f"""WITH {LATEST}
SELECT CAST(row_number() OVER (ORDER BY total_cases DESC, location ASC) AS INTEGER) AS rank,
       location, latest_day, total_cases
FROM latest ORDER BY total_cases DESC, location ASC LIMIT 10"""

CASES_PER_MILLION = f"""WITH {LATEST},
pop AS (SELECT location, max(population) AS population FROM country_series
        WHERE NOT coalesce(starts_with(iso_code, 'OWID_'), false) GROUP BY location)
SELECT l.location, l.latest_day, l.total_cases, p.population,
       CASE WHEN p.population <> 0 THEN l.total_cases * 1000000.0 / p.population END AS per_million
FROM latest l LEFT JOIN pop p ON l.location IS NOT DISTINCT FROM p.location"""

CASE_FATALITY = f"""WITH per_day AS (
  SELECT location, CAST({_ts('date', ('iso_date',))} AS DATE) AS day,
         max(CASE WHEN NOT isnan(total_cases) THEN total_cases END) AS c,
         max(CASE WHEN NOT isnan(total_deaths) THEN total_deaths END) AS d
  FROM country_series WHERE NOT coalesce(starts_with(iso_code, 'OWID_'), false) GROUP BY ALL),
both_known AS (SELECT * FROM per_day WHERE day IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL),
latest AS (SELECT location, max(day) AS latest_day, arg_max({_whole('c')}, day) AS cases,
                  arg_max({_whole('d')}, day) AS deaths FROM both_known GROUP BY location)
SELECT location, latest_day, cases, deaths,
       CASE WHEN cases <> 0 THEN CAST(deaths AS DOUBLE) / cases END AS fatality_ratio FROM latest"""

WEEKLY_BY_CONTINENT = f"""WITH {DAY_TOTALS.strip()},
cont AS (SELECT location, max(continent) AS continent FROM country_series
         WHERE continent IS NOT NULL GROUP BY location)
SELECT c.continent, CAST(date_trunc('week', d.day) AS DATE) AS week_start,
       CAST(sum(d.new_cases) AS BIGINT) AS new_cases, count(DISTINCT [d.location]) AS locations
FROM daily d JOIN cont c ON d.location IS NOT DISTINCT FROM c.location
WHERE d.new_cases IS NOT NULL GROUP BY ALL"""

GAP_FILL = f"""WITH {DAY_TOTALS.strip()},
spans AS (SELECT location, min(day) AS a, max(day) AS b FROM day_totals GROUP BY location),
days AS (SELECT location, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT d.location, d.day,
       last_value(t.total_cases IGNORE NULLS) OVER (PARTITION BY d.location ORDER BY d.day
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_cases,
       t.total_cases IS NULL AS filled
FROM days d LEFT JOIN day_totals t ON d.location IS NOT DISTINCT FROM t.location AND d.day = t.day"""

DOUBLING_TIME = f"""WITH {DAY_TOTALS.strip()},
halves AS (
  SELECT b.location, b.day, b.total_cases,
         (SELECT max(e.day) FROM day_totals e WHERE e.location IS NOT DISTINCT FROM b.location AND e.day < b.day
            AND e.total_cases <= b.total_cases / 2.0) AS half_day
  FROM day_totals b WHERE b.total_cases >= 100)
SELECT location, day, total_cases, half_day, CAST(day - half_day AS INTEGER) AS days_to_double FROM halves"""

NEGATIVE_CORRECTIONS = """
SELECT location, date, min(new_cases) FILTER (WHERE new_cases < 0) AS new_cases,
       max(total_cases) FILTER (WHERE NOT isnan(total_cases)) AS total_cases,
       count(*) FILTER (WHERE new_cases < 0) AS reports
FROM country_series GROUP BY location, date HAVING count(*) FILTER (WHERE new_cases < 0) > 0"""

OUTLIERS = f"""WITH {DAY_TOTALS.strip()},
base AS (SELECT location, day, new_cases FROM daily WHERE new_cases IS NOT NULL),
win AS (SELECT b.location, b.day, b.new_cases, p.new_cases AS v
        FROM base b JOIN base p ON p.location = b.location AND p.day >= b.day - 28 AND p.day < b.day),
med AS (SELECT location, day, new_cases, median(v) AS med, count(*) AS n FROM win GROUP BY ALL),
mad AS (SELECT m.location, m.day, m.new_cases, m.med, median(abs(w.v - m.med)) AS mad
        FROM med m JOIN win w ON m.location = w.location AND m.day = w.day
        WHERE m.n >= 14 GROUP BY ALL)
SELECT location, day, new_cases, med, mad FROM mad
WHERE (mad > 0 AND abs(new_cases - med) > 5 * mad) OR (mad = 0 AND new_cases <> med)"""

PARSED_REPORTS = f"""
reports AS (SELECT *, {_ts('last_update', ALL)} AS report_time FROM province_reports)"""

LATEST_REPORT_PER_PLACE = f"""WITH {PARSED_REPORTS.strip()},
ranked AS (SELECT *, row_number() OVER (PARTITION BY country_region, province_state, admin2
             ORDER BY report_time DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST,
                      recovered DESC NULLS LAST, active DESC NULLS LAST) AS rn
           FROM reports WHERE report_time IS NOT NULL)
SELECT country_region, province_state, admin2, report_time AS last_report, confirmed, deaths, recovered, active
FROM ranked WHERE rn = 1"""

UPSERT_LATEST_PLACE_STATE = LATEST_REPORT_PER_PLACE.replace(
    "FROM reports WHERE report_time IS NOT NULL",
    f"FROM reports WHERE report_time IS NOT NULL AND path IN (SELECT path FROM (SELECT path, {FEED_OF_PATH} AS feed "
    "FROM object_listing) WHERE feed = 'province')")

PROVINCE_ROLLUP = f"""WITH {PARSED_REPORTS.strip()}, {DAY_TOTALS.strip()},
per_place AS (SELECT country_region, province_state, admin2, CAST(report_time AS DATE) AS day,
                     max(confirmed) AS place_total
              FROM reports WHERE report_time IS NOT NULL AND confirmed IS NOT NULL AND NOT isnan(confirmed)
              GROUP BY ALL),
per_country AS (SELECT country_region AS country, day, count(*) AS places,
                       {_whole('sum(place_total)')} AS province_sum FROM per_place GROUP BY ALL)
SELECT p.country, p.day, p.places, p.province_sum, t.total_cases AS series_total,
       p.province_sum - t.total_cases AS difference
FROM per_country p LEFT JOIN day_totals t ON t.location = p.country AND t.day = p.day"""

DEDUPE_PROVINCE_REPORTS = """
SELECT country_region, province_state, admin2, last_update, confirmed, deaths, recovered, active, latitude,
       longitude, combined_key, count(*) AS copies, count(DISTINCT path) AS objects
FROM province_reports GROUP BY ALL"""

RECONCILE_PLACE_NAMES = r"""WITH names AS (
  SELECT raw_name, count(*) AS rows FROM (
    SELECT country_region AS raw_name FROM province_reports UNION ALL SELECT location FROM country_series)
  WHERE raw_name IS NOT NULL GROUP BY raw_name),
keyed AS (SELECT raw_name, rows,
                 lower(regexp_replace(raw_name, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS match_key
          FROM names),
pref AS (SELECT match_key, arg_min(raw_name, (-rows, raw_name)) AS preferred FROM keyed GROUP BY match_key)
SELECT k.raw_name, k.match_key, p.preferred, k.rows FROM keyed k JOIN pref p ON k.match_key = p.match_key"""

FEED_DISCREPANCY = f"""WITH {API_CTES.strip()}, {DAY_TOTALS.strip()},
api_rows AS ({NORMALIZED_API}),
api AS (SELECT country, CAST(date AS DATE) AS day, arg_max(total_conf, (date, total_conf)) AS api_total
        FROM api_rows WHERE date IS NOT NULL AND total_conf IS NOT NULL GROUP BY ALL)
SELECT a.country, a.day, a.api_total, t.total_cases AS series_total, a.api_total - t.total_cases AS difference
FROM api a JOIN day_totals t ON t.location = a.country AND t.day = a.day"""

US_COUNTY_ROLLUP = f"""WITH {CSV_CTES.strip()}, {UNION_CTE.strip()},
rows_ AS (SELECT {_ts('date', ('iso_date', 'us_date'))} AS date, state_name AS state, county_fips,
                 {_z(_num('confirmed'))} AS c, {_z(_num('deaths'))} AS d FROM us_rows),
per_county AS (SELECT state, county_fips, date, max(c) AS c, max(d) AS d FROM rows_
               WHERE date IS NOT NULL GROUP BY ALL)
SELECT state, CAST(date AS DATE) AS day, count(*) AS counties, CAST(sum(c) AS BIGINT) AS confirmed,
       CAST(sum(d) AS BIGINT) AS deaths
FROM per_county GROUP BY ALL"""

APPROX_TOP_PLACES = """
SELECT country_region, province_state, admin2, count(*) AS reports FROM province_reports
GROUP BY ALL ORDER BY reports DESC, country_region NULLS FIRST, province_state NULLS FIRST, admin2 NULLS FIRST
LIMIT 20"""

STREAM_LATEST_BY_COUNTRY = f"""WITH {API_CTES.strip()},
el AS (SELECT Country AS country, {_ts('Date', ('iso_time',))} AS as_of, TotalConfirmed, TotalDeaths FROM api_flat),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY as_of DESC,
             TotalConfirmed DESC NULLS LAST, TotalDeaths DESC NULLS LAST) AS rn FROM el WHERE as_of IS NOT NULL)
SELECT country, as_of, TotalConfirmed AS total_confirmed, TotalDeaths AS total_deaths FROM ranked WHERE rn = 1"""

STREAM_HOURLY_FETCH_STATUS = """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, status, count(*) AS fetches,
       count(*) FILTER (WHERE attempt > 1) AS retries
FROM api_documents GROUP BY ALL"""

TABLE_ROW_COUNTS = f"{CANDIDATE_CTES}\n" + "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in ("stg_world", "stg_us")]
    + [f"SELECT '{t}', count(*) FROM ({DIMENSION_SQL[t]})" for t in DIMENSION_SQL])

def _match_key(name: str) -> str:
    """A name without surrounding white space, in lower case."""
    space = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
    return f"lower(regexp_replace({name}, '^{space}|{space}$', '', 'g'))"


COUNTRY_DAY_PANEL = f"""WITH {API_CTES.strip()},
rows_ AS (
  SELECT 'api' AS feed, {_match_key('Country')} AS country, {_ts('Date', ALL)} AS time, TotalConfirmed AS confirmed,
         TotalDeaths AS deaths, TotalRecovered AS recovered FROM api_flat
  UNION ALL SELECT 'province', {_match_key('country_region')}, {_ts('last_update', ALL)}, {_whole('confirmed')},
         {_whole('deaths')}, {_whole('recovered')}
  FROM province_reports WHERE province_state IS NULL AND admin2 IS NULL
  UNION ALL SELECT 'series', {_match_key('location')}, {_ts('date', ALL)}, {_whole('total_cases')},
         {_whole('total_deaths')}, NULL FROM country_series)
SELECT country, CAST(time AS DATE) AS day, max(confirmed) AS confirmed, max(deaths) AS deaths, max(recovered) AS recovered,
       CAST(count(DISTINCT feed) AS INTEGER) AS feeds
FROM rows_ WHERE country IS NOT NULL AND time IS NOT NULL AND country NOT IN (
  SELECT {_match_key('location')} FROM country_series WHERE location IS NOT NULL AND starts_with(iso_code, 'OWID_'))
GROUP BY ALL"""

US_STATE_DAY_PANEL = f"""WITH {CSV_CTES.strip()}, {UNION_CTE.strip()},
tested AS (
  SELECT fips AS state_fips, CAST({_ts('date', ('compact', 'iso_date'))} AS DATE) AS day, max({_num('positive')}) AS positives,
         max({_num('totalTestResults')}) AS tests, max({_num('hospitalized')}) AS hospitalized, max({_num('death')}) AS deaths
  FROM state_testing GROUP BY ALL),
by_county AS (
  SELECT state_fips, CAST({_ts('date', ('iso_date', 'us_date'))} AS DATE) AS day, county_fips,
         max({_num('confirmed')}) AS confirmed, max({_num('deaths')}) AS deaths
  FROM us_rows GROUP BY ALL),
counties AS (
  SELECT state_fips, day, count(*) AS counties, CAST(sum(confirmed) AS BIGINT) AS county_confirmed,
         CAST(sum(deaths) AS BIGINT) AS county_deaths
  FROM by_county GROUP BY ALL)
SELECT state_fips, day, positives, tests, hospitalized, deaths, coalesce(counties, 0) AS counties, county_confirmed,
       county_deaths
FROM tested FULL JOIN counties USING (state_fips, day) WHERE state_fips IS NOT NULL AND day IS NOT NULL"""

REPORT_REVISIONS = f"""WITH {PARSED_REPORTS.strip()},
routed AS (SELECT path, modified_at, {FEED_OF_PATH} AS feed FROM object_listing),
stated AS (
  SELECT country_region, province_state, admin2, CAST(report_time AS DATE) AS day, modified_at, path,
         {', '.join(f"max({count}) FILTER (NOT isnan({count})) AS {count}"
                    for count in ('confirmed', 'deaths', 'recovered', 'active'))}
  FROM reports JOIN routed USING (path) WHERE feed = 'province' AND report_time IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT *, row_number() OVER place_day = 1 OR (confirmed, deaths, recovered, active) IS DISTINCT FROM
         (lag(confirmed) OVER place_day, lag(deaths) OVER place_day, lag(recovered) OVER place_day, lag(active) OVER place_day)
         AS changed
  FROM stated WINDOW place_day AS (PARTITION BY country_region, province_state, admin2, day ORDER BY modified_at, path))
SELECT country_region, province_state, admin2, day, CAST(row_number() OVER place_day AS INTEGER) AS version, confirmed,
       deaths, recovered, active, modified_at AS valid_from, lead(modified_at) OVER place_day AS valid_to
FROM compared WHERE changed
WINDOW place_day AS (PARTITION BY country_region, province_state, admin2, day ORDER BY modified_at, path)"""


def _object_lines(normalized: str, table: str, feed: str, reason: str) -> str:
    return (f"SELECT 'object' AS source, path AS unit, NULL AS member, {reason} AS reason FROM ({normalized}, path "
            f"FROM {table} WHERE path IN (SELECT path FROM routed WHERE feed = '{feed}'))")


LOAD_MANIFEST = f"""{CANDIDATE_CTES},
handled AS (
  {_object_lines(NORMALIZED_PROVINCE, 'province_reports', 'province', WORLD_REASON)}
  UNION ALL {_object_lines(NORMALIZED_SERIES, 'country_series', 'series', WORLD_REASON)}
  UNION ALL {_object_lines(NORMALIZED_TESTING, 'state_testing', 'testing', US_REASON)}
  UNION ALL SELECT 'document', CAST(doc_id AS VARCHAR), NULL, {WORLD_REASON}
  FROM ({NORMALIZED_API.replace('FROM api_flat', ', doc_id FROM api_flat')})
  UNION ALL SELECT 'member', archive, member, {US_REASON}
  FROM ({NORMALIZED_US_COUNTS.replace('FROM us_rows', ', archive, member FROM us_rows')})
  UNION ALL SELECT 'member', archive, member, {WORLD_REASON}
  FROM ({NORMALIZED_SNAPSHOT.replace('FROM snapshot_rows', ', archive, member FROM snapshot_rows')})),
counted AS (
  SELECT source, unit, member, count(*) AS n, count(*) FILTER (reason IS NULL) AS fitting FROM handled GROUP BY ALL),
units AS (
  SELECT 'object' AS source, path AS unit, NULL AS member, feed FROM routed
  UNION ALL SELECT 'document', CAST(doc_id AS VARCHAR), NULL,
         CASE WHEN doc_id IN (SELECT doc_id FROM api_docs) THEN 'api' END FROM api_documents
  UNION ALL SELECT DISTINCT 'member', archive, member,
         CASE WHEN NOT suffix(member, '.csv') THEN NULL WHEN contains(member, 'USAFacts') THEN 'us_counts'
              WHEN contains(member, 'worldometer') THEN 'snapshot' END FROM archive_lines)
SELECT u.source, u.unit, u.member, u.feed, coalesce(c.n, 0) AS rows_read, coalesce(c.fitting, 0) AS rows_appended,
       coalesce(c.n - c.fitting, 0) AS rows_rejected
FROM units u LEFT JOIN counted c ON u.source = c.source AND u.unit = c.unit AND u.member IS NOT DISTINCT FROM c.member"""


ORACLE_SQL: dict[str, str] = {
    "table_row_counts": TABLE_ROW_COUNTS,
    "explode_envelope": EXPLODE_ENVELOPE,
    "scan_prefixes": SCAN_PREFIXES,
    "scan_recursive": SCAN_RECURSIVE,
    "route_by_path": ROUTE_BY_PATH,
    "scan_csv_by_header": SCAN_CSV_BY_HEADER,
    "union_by_name": UNION_BY_NAME,
    "fetch_retry_summary": FETCH_RETRY_SUMMARY,
    "normalize_api_summary": NORMALIZE_API_SUMMARY,
    "normalize_province_report": NORMALIZE_PROVINCE_REPORT,
    "normalize_country_series": NORMALIZE_COUNTRY_SERIES,
    "normalize_state_testing": NORMALIZE_STATE_TESTING,
    "normalize_us_counts": NORMALIZE_US_COUNTS,
    "normalize_world_snapshot": NORMALIZE_WORLD_SNAPSHOT,
    "parse_testing_numbers": PARSE_TESTING_NUMBERS,
    "parse_report_times": PARSE_REPORT_TIMES,
    "quarantine_bad_dates": QUARANTINE_BAD_DATES,
    "late_arriving_rows": LATE_ARRIVING_ROWS,
    "feed_freshness": FEED_FRESHNESS,
    "conform_world_rows": CONFORM_WORLD_ROWS,
    "conform_us_rows": CONFORM_US_ROWS,
    "stage_world": STAGE_WORLD,
    "stage_us": STAGE_US,
    "replace_staging": STAGE_WORLD,
    "ingest_api_summary": INGEST_API_SUMMARY,
    "ingest_object_store_feeds": INGEST_OBJECT_STORE_FEEDS,
    "ingest_archive_feeds": INGEST_ARCHIVE_FEEDS,
    "dim_world_confirmed": DIMENSION_ORACLES["dim_world_confirmed"],
    "dim_world_active": DIMENSION_ORACLES["dim_world_active"],
    "dim_world_deaths": DIMENSION_ORACLES["dim_world_deaths"],
    "dim_world_recovered": DIMENSION_ORACLES["dim_world_recovered"],
    "dim_us_confirmed": DIMENSION_ORACLES["dim_us_confirmed"],
    "dim_us_deaths": DIMENSION_ORACLES["dim_us_deaths"],
    "dim_us_hospital": DIMENSION_ORACLES["dim_us_hospital"],
    "star_join_world": STAR_JOIN_WORLD,
    "star_join_us": STAR_JOIN_US,
    "load_star_world": LOAD_STAR_WORLD,
    "load_star_us": LOAD_STAR_US,
    "audit_warehouse": AUDIT_WAREHOUSE,
    "refresh_warehouse": AUDIT_WAREHOUSE,
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "export_staging_jsonl": EXPORT_STAGING_JSONL,
    "incremental_refresh_world": INCREMENTAL_REFRESH_WORLD,
    "incremental_refresh_us": INCREMENTAL_REFRESH_US,
    "resume_refresh_after_stop": INCREMENTAL_REFRESH_WORLD,
    "duplicate_groups": DUPLICATE_GROUPS,
    "profile_nulls": PROFILE_NULLS,
    "profile_schema": PROFILE_SCHEMA,
    "daily_new_cases_by_country": DAILY_NEW_CASES,
    "rolling_7day_new_cases": ROLLING_7DAY,
    "top_countries_by_cases": TOP_COUNTRIES,
    "case_fatality_by_country": CASE_FATALITY,
    "cases_per_million": CASES_PER_MILLION,
    "weekly_cases_by_continent": WEEKLY_BY_CONTINENT,
    "gap_fill_daily_series": GAP_FILL,
    "doubling_time": DOUBLING_TIME,
    "negative_corrections": NEGATIVE_CORRECTIONS,
    "outlier_daily_increments": OUTLIERS,
    "latest_report_per_place": LATEST_REPORT_PER_PLACE,
    "upsert_latest_place_state": UPSERT_LATEST_PLACE_STATE,
    "province_rollup_vs_country": PROVINCE_ROLLUP,
    "dedupe_province_reports": DEDUPE_PROVINCE_REPORTS,
    "reconcile_place_names": RECONCILE_PLACE_NAMES,
    "feed_discrepancy_by_country_day": FEED_DISCREPANCY,
    "us_county_rollup_by_state": US_COUNTY_ROLLUP,
    "approx_top_places_by_reports": APPROX_TOP_PLACES,
    "country_day_panel": COUNTRY_DAY_PANEL,
    "us_state_day_panel": US_STATE_DAY_PANEL,
    "report_revision_history": REPORT_REVISIONS,
    "load_manifest": LOAD_MANIFEST,
    "stream_latest_by_country": STREAM_LATEST_BY_COUNTRY,
    "stream_hourly_fetch_status": STREAM_HOURLY_FETCH_STATUS,
}
