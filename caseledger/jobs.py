"""Jobs with the signature ``(spark, folder) -> DataFrame`` over the raw feed tables.

``folder`` holds the six raw feed tables as Parquet.  Jobs that write tables build
their warehouse in a fresh folder under the session's shared checkpoint folder, so
runs never collide and every executor can reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.functions.numbers import parse_number
from caseledger.functions.times import ALL_FORMATS, parse_timestamp, utc_date
from caseledger.operators import panels, quality, series
from caseledger.operators.normalize import (
    DEFAULT_SNAPSHOT_AS_OF, normalize_api_summary, normalize_country_series,
    normalize_province_report, normalize_state_testing, normalize_us_counts,
    normalize_world_snapshot,
)
from caseledger.operators.revisions import report_revisions
from caseledger.plans import ingest, refresh, star_load, star_refresh
from caseledger.plans.warehouse import Warehouse
from caseledger.schemas import STG_US_COLUMNS, STG_WORLD_COLUMNS, US_DIMENSIONS, WORLD_DIMENSIONS
from caseledger.session import run_folder
from caseledger.sources import api, archives, listing
from caseledger.sources.tables import FeedTables


def _feeds(spark: SparkSession, folder: str) -> FeedTables:
    return FeedTables(spark, folder)


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, name))


def built_warehouse(spark: SparkSession, folder: str, name: str) -> Warehouse:
    """A warehouse loaded from empty with every feed and both stars."""
    wh = new_warehouse(spark, name)
    refresh.build_warehouse(wh, _feeds(spark, folder))
    return wh


def staged_warehouse(spark: SparkSession, folder: str, name: str,
                     tables: tuple[str, ...] = ("stg_world", "stg_us")) -> Warehouse:
    """A warehouse whose staging tables (both by default) hold one full load from empty."""
    wh = new_warehouse(spark, name)
    wh.reset_tables(["stg_world", "stg_us", "quarantine_world", "quarantine_us"])
    refresh.load_all_feeds(wh, _feeds(spark, folder), tables)
    return wh


WORLD = ("stg_world",)
US = ("stg_us",)


# -- sources ----------------------------------------------------------------------------

def explode_envelope(spark, folder):
    return api.explode_envelope(_feeds(spark, folder).api_documents)


def scan_prefixes(spark, folder):
    return listing.scan_prefixes(_feeds(spark, folder).object_listing)


def scan_recursive(spark, folder):
    return listing.scan_recursive(_feeds(spark, folder).object_listing)


def route_by_path(spark, folder):
    return listing.route_by_path(_feeds(spark, folder).object_listing)


def scan_csv_by_header(spark, folder):
    return archives.scan_csv_by_header(_feeds(spark, folder).archive_lines)


def union_by_name(spark, folder):
    return archives.union_by_name(_feeds(spark, folder).archive_lines)


def fetch_retry_summary(spark, folder):
    return api.fetch_retry_summary(_feeds(spark, folder).api_documents)


# -- normalisers over routed objects --------------------------------------------------------

def normalize_api_summary_job(spark, folder):
    return normalize_api_summary(api.explode_envelope(_feeds(spark, folder).api_documents))


def normalize_province_report_job(spark, folder):
    return normalize_province_report(_feeds(spark, folder).province_reports)


def normalize_state_testing_job(spark, folder):
    return normalize_state_testing(_feeds(spark, folder).state_testing)


def normalize_country_series_job(spark, folder):
    return normalize_country_series(_feeds(spark, folder).country_series)


def normalize_us_counts_job(spark, folder):
    return normalize_us_counts(archives.union_by_name(_feeds(spark, folder).archive_lines))


def normalize_world_snapshot_job(spark, folder, as_of: str = DEFAULT_SNAPSHOT_AS_OF):
    return normalize_world_snapshot(archives.world_snapshot_lines(_feeds(spark, folder).archive_lines), as_of)


def parse_testing_numbers(spark, folder):
    """Every count field of the testing feed with its parsed value (NULL for junk)."""
    columns = ["positive", "negative", "positiveIncrease", "death", "deathIncrease", "hospitalized",
               "hospitalizedIncrease", "totalTestResults"]
    lines = _feeds(spark, folder).state_testing
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])
    return (lines.select("path", "line_no", F.explode(pairs).alias("p"))
            .select("path", "line_no", "p.column_name", "p.raw",
                    parse_number(F.col("p.raw")).alias("value")))


def parse_report_times(spark, folder):
    return series.report_times(_feeds(spark, folder).province_reports)


DATE_COLUMNS = [("province", "province_reports", "last_update"), ("testing", "state_testing", "date"),
                ("series", "country_series", "date")]


def _dated_lines(feeds: FeedTables) -> DataFrame:
    parts = [getattr(feeds, table).select(F.lit(feed).alias("feed"), "path", "line_no",
                                          F.col(col).alias("raw"))
             for feed, table, col in DATE_COLUMNS]
    return (parts[0].unionByName(parts[1]).unionByName(parts[2])
            .withColumn("parsed", parse_timestamp(F.col("raw"), ALL_FORMATS)))


def quarantine_bad_dates(spark, folder):
    """Feed lines whose date is missing or fits no accepted layout, one row per line."""
    wh = new_warehouse(spark, "quarantine_bad_dates")
    bad = (_dated_lines(_feeds(spark, folder)).filter(F.col("parsed").isNull())
           .select("feed", "path", "line_no", "raw").dropDuplicates(["feed", "path", "line_no"]))
    out = f"{wh.root}/quarantine_bad_dates"
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def late_arriving_rows(spark, folder, max_lag_days: int = 7):
    """Objects carrying data days more than ``max_lag_days`` before they were written."""
    feeds = _feeds(spark, folder)
    objects = feeds.object_listing.select("path", "modified_at")
    lines = _dated_lines(feeds).join(objects, on="path", how="inner")
    lag = F.datediff(utc_date(F.col("modified_at")), F.to_date("parsed"))
    per_object = lines.groupBy("path", "feed", "modified_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > max_lag_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"))
    return per_object.filter(F.col("late_rows") > 0)


def feed_freshness(spark, folder):
    feeds = _feeds(spark, folder)
    objects = listing.routed_objects(feeds.object_listing)
    per_feed_objects = objects.groupBy("feed").agg(F.count(F.lit(1)).alias("objects"),
                                                   F.max("modified_at").alias("latest_write"))
    lines = _dated_lines(feeds).join(objects.select("path", "feed"), on=["path", "feed"], how="inner")
    per_feed_lines = lines.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"),
                                               F.max(F.to_date("parsed")).alias("latest_data_day"))
    names = spark.createDataFrame([(f,) for f, _, _ in DATE_COLUMNS], "feed string")
    return (names.join(per_feed_objects, on="feed", how="left").join(per_feed_lines, on="feed", how="left")
            .select("feed", F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "latest_data_day", "latest_write"))


# -- conform and staging ------------------------------------------------------------------

def conform_world_rows(spark, folder):
    """World candidates the staging table cannot hold, written as the world quarantine."""
    feeds = _feeds(spark, folder)
    wh = new_warehouse(spark, "conform_world_rows")
    wh.reset_tables(["quarantine_world"])
    tagged = ingest.world_candidates(feeds.api_documents, feeds.object_listing, feeds.province_reports,
                                     feeds.country_series, feeds.archive_lines)
    wh.append("quarantine_world", ingest.rejected(tagged, STG_WORLD_COLUMNS))
    return wh.read("quarantine_world")


def conform_us_rows(spark, folder):
    feeds = _feeds(spark, folder)
    wh = new_warehouse(spark, "conform_us_rows")
    wh.reset_tables(["quarantine_us"])
    tagged = ingest.us_candidates(feeds.object_listing, feeds.state_testing, feeds.archive_lines)
    wh.append("quarantine_us", ingest.rejected(tagged, STG_US_COLUMNS))
    return wh.read("quarantine_us")


def ingest_api_summary(spark, folder):
    wh = new_warehouse(spark, "ingest_api_summary")
    wh.reset_tables(["stg_world", "quarantine_world"])
    return ingest.ingest_api_summary(wh, _feeds(spark, folder).api_documents)


def ingest_object_store_feeds(spark, folder):
    feeds = _feeds(spark, folder)
    wh = new_warehouse(spark, "ingest_object_store_feeds")
    wh.reset_tables(["stg_world", "stg_us", "quarantine_world", "quarantine_us"])
    return ingest.ingest_object_store_feeds(wh, feeds.object_listing, feeds.province_reports,
                                            feeds.state_testing, feeds.country_series)


def ingest_archive_feeds(spark, folder):
    wh = new_warehouse(spark, "ingest_archive_feeds")
    wh.reset_tables(["stg_world", "stg_us", "quarantine_world", "quarantine_us"])
    return ingest.ingest_archive_feeds(wh, _feeds(spark, folder).archive_lines)


def stage_world(spark, folder):
    return staged_warehouse(spark, folder, "stage_world", WORLD).read("stg_world")


def stage_us(spark, folder):
    return staged_warehouse(spark, folder, "stage_us", US).read("stg_us")


def replace_staging(spark, folder):
    """Replace world staging with a fresh full load twice; the table holds it once."""
    feeds = _feeds(spark, folder)
    wh = new_warehouse(spark, "replace_staging")
    wh.reset_tables(["stg_world", "quarantine_world"])
    for _ in range(2):
        fresh = ingest.world_candidates(feeds.api_documents, feeds.object_listing,
                                        feeds.province_reports, feeds.country_series,
                                        feeds.archive_lines)
        wh.replace("stg_world", fresh.filter(F.col("reason").isNull()).select(*STG_WORLD_COLUMNS))
    return wh.read("stg_world")


# -- stars ----------------------------------------------------------------------------------

def load_star_world(spark, folder):
    wh = staged_warehouse(spark, folder, "load_star_world", WORLD)
    return star_load.load_star_world(wh)


def load_star_us(spark, folder):
    wh = staged_warehouse(spark, folder, "load_star_us", US)
    return star_load.load_star_us(wh)


def _dimension_job(table: str):
    def job(spark, folder):
        wh = staged_warehouse(spark, folder, table, WORLD if table in WORLD_DIMENSIONS else US)
        if table in WORLD_DIMENSIONS:
            star_load.load_star_world(wh)
        else:
            star_load.load_star_us(wh)
        return star_load.dimension(wh, table)
    job.__name__ = table
    job.__doc__ = f"The {table} dimension as loaded from full staging."
    return job


dim_world_confirmed = _dimension_job("dim_world_confirmed")
dim_world_active = _dimension_job("dim_world_active")
dim_world_deaths = _dimension_job("dim_world_deaths")
dim_world_recovered = _dimension_job("dim_world_recovered")
dim_us_confirmed = _dimension_job("dim_us_confirmed")
dim_us_deaths = _dimension_job("dim_us_deaths")
dim_us_hospital = _dimension_job("dim_us_hospital")


def fact_world(spark, folder):
    wh = staged_warehouse(spark, folder, "fact_world", WORLD)
    star_load.load_star_world(wh)
    return wh.read("fact_world")


def fact_us(spark, folder):
    wh = staged_warehouse(spark, folder, "fact_us", US)
    star_load.load_star_us(wh)
    return wh.read("fact_us")


def star_join_world(spark, folder):
    wh = staged_warehouse(spark, folder, "star_join_world", WORLD)
    star_load.load_star_world(wh)
    return star_load.star_join_world(wh)


def star_join_us(spark, folder):
    wh = staged_warehouse(spark, folder, "star_join_us", US)
    star_load.load_star_us(wh)
    return star_load.star_join_us(wh)


def incremental_refresh_star_world(spark, folder):
    """The world star after one refresh for each year in which objects were written, oldest first."""
    feeds = _feeds(spark, folder)
    wh = new_warehouse(spark, "incremental_refresh_star_world")
    written = F.year(utc_date(F.col("modified_at")))
    objects = listing.routed_objects(feeds.object_listing)
    for (year,) in objects.select(written).distinct().orderBy(written).collect():
        star_refresh.refresh_star_world(wh, feeds.object_listing.filter(written <= year), feeds.province_reports,
                                        feeds.country_series)
    return star_refresh.loaded_star_world(wh)


# -- audits -----------------------------------------------------------------------------------

def refresh_warehouse(spark, folder):
    wh = new_warehouse(spark, "refresh_warehouse")
    return refresh.refresh_warehouse(wh, _feeds(spark, folder))


def audit_warehouse(spark, folder):
    wh = built_warehouse(spark, folder, "audit_warehouse")
    wh.create_tables(["audit_report"])
    wh.replace("audit_report", refresh.audit_warehouse(wh))
    return wh.read("audit_report")


def check_primary_keys(spark, folder):
    return refresh.check_primary_keys(built_warehouse(spark, folder, "check_primary_keys"))


def check_foreign_keys(spark, folder):
    return refresh.check_foreign_keys(built_warehouse(spark, folder, "check_foreign_keys"),
                                      _feeds(spark, folder))


def duplicate_groups(spark, folder):
    reports = _feeds(spark, folder).province_reports
    return quality.duplicate_groups(reports, reports.columns, count_name="copies")


def profile_nulls(spark, folder):
    return quality.profile_nulls(_feeds(spark, folder).all())


def profile_schema(spark, folder):
    return quality.profile_schema(_feeds(spark, folder).all())


# -- series analytics ------------------------------------------------------------------------

def daily_new_cases_by_country(spark, folder):
    return series.daily_new_cases(_feeds(spark, folder).country_series)


def rolling_7day_new_cases(spark, folder):
    return series.rolling_new_cases(_feeds(spark, folder).country_series, 7)


def top_countries_by_cases(spark, folder):
    return series.top_countries_by_cases(_feeds(spark, folder).country_series, 10)


def case_fatality_by_country(spark, folder):
    return series.case_fatality(_feeds(spark, folder).country_series)


def cases_per_million(spark, folder):
    return series.cases_per_million(_feeds(spark, folder).country_series)


def feed_discrepancy_by_country_day(spark, folder):
    feeds = _feeds(spark, folder)
    api_rows = normalize_api_summary(api.explode_envelope(feeds.api_documents))
    return series.feed_discrepancy(api_rows, feeds.country_series)


def province_rollup_vs_country(spark, folder):
    feeds = _feeds(spark, folder)
    return series.province_rollup(feeds.province_reports, feeds.country_series)


def latest_report_per_place(spark, folder):
    return series.latest_report_per_place(_feeds(spark, folder).province_reports)


def us_county_rollup_by_state(spark, folder):
    """Archived county counts to state totals per day, repeated archives not added up.

    Rows follow the US-counts normaliser (junk counts are 0) and keep the county
    code; each county and day takes its greatest counts over every archive and
    member before the state sum.
    """
    rows = archives.union_by_name(_feeds(spark, folder).archive_lines)
    normalised = rows.select(
        parse_timestamp(F.col("date"), ("iso_date", "us_date")).alias("date"),
        F.col("state_name").alias("state"), "county_fips",
        F.coalesce(parse_number(F.col("confirmed")), F.lit(0)).alias("conf_cases"),
        F.coalesce(parse_number(F.col("deaths")), F.lit(0)).alias("death"))
    per_county = (normalised.filter(F.col("date").isNotNull())
                  .groupBy("state", "county_fips", "date")
                  .agg(F.max("conf_cases").alias("c"), F.max("death").alias("d")))
    return (per_county.groupBy("state", F.to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("counties"), F.sum("c").alias("confirmed"),
                 F.sum("d").alias("deaths")))


def weekly_cases_by_continent(spark, folder):
    return series.weekly_by_continent(_feeds(spark, folder).country_series)


def doubling_time(spark, folder):
    return series.doubling_time(_feeds(spark, folder).country_series)


def gap_fill_daily_series(spark, folder):
    return series.gap_fill(_feeds(spark, folder).country_series)


def negative_corrections(spark, folder):
    return series.negative_corrections(_feeds(spark, folder).country_series)


def reconcile_place_names(spark, folder):
    feeds = _feeds(spark, folder)
    return series.reconcile_place_names(feeds.province_reports, feeds.country_series)


def dedupe_province_reports(spark, folder):
    return series.dedupe_reports(_feeds(spark, folder).province_reports)


def approx_distinct_places_per_day(spark, folder):
    return series.approx_distinct_places(_feeds(spark, folder).province_reports)


def approx_new_case_quantiles(spark, folder):
    return series.approx_new_case_quantiles(_feeds(spark, folder).country_series)


def approx_top_places_by_reports(spark, folder):
    return series.top_places_by_reports(_feeds(spark, folder).province_reports, 20)


def outlier_daily_increments(spark, folder):
    return series.outlier_increments(_feeds(spark, folder).country_series)


def country_day_panel(spark, folder):
    """One row per country and day from the three dated world feeds."""
    feeds = _feeds(spark, folder)
    return panels.country_day_panel(api.explode_envelope(feeds.api_documents), feeds.province_reports,
                                    feeds.country_series)


def us_state_day_panel(spark, folder):
    """One row per state and day from state testing and archived county counts."""
    feeds = _feeds(spark, folder)
    return panels.us_state_day_panel(feeds.state_testing, archives.union_by_name(feeds.archive_lines))


def report_revision_history(spark, folder):
    """Every version of each place's daily counts, with the time it was valid."""
    feeds = _feeds(spark, folder)
    return report_revisions(feeds.province_reports, feeds.object_listing)


# -- sinks -----------------------------------------------------------------------------------

def export_staging_jsonl(spark, folder):
    """World staging written as JSON lines (every key, date as epoch millis) and read back."""
    from caseledger.sinks.documents import export_jsonl
    from caseledger.schemas import STG_WORLD_COUNTS
    from pyspark.sql import types as T
    wh = staged_warehouse(spark, folder, "export_staging_jsonl", WORLD)
    out = f"{wh.root}/export/stg_world_jsonl"
    export_jsonl(wh.read("stg_world"), out)
    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("state", T.StringType())]
                          + [T.StructField(c, T.IntegerType()) for c in STG_WORLD_COUNTS]
                          + [T.StructField("date", T.LongType())])
    return spark.read.schema(schema).option("mode", "FAILFAST").json(out)


def export_world_documents(spark, folder):
    """World staging published as one JSON array document per country."""
    from caseledger.sinks.documents import read_country_documents, write_country_documents
    wh = staged_warehouse(spark, folder, "export_world_documents", WORLD)
    out = f"{wh.root}/export/world_documents"
    write_country_documents(wh.read("stg_world"), out)
    return read_country_documents(spark, out)


def atomic_reload_staging(spark, folder):
    """Reload world staging twice through validation: a full load, then a truncated one.

    The full load is valid and published.  The second load carries only the
    province feed, so the others are missing and it is not published: the full load
    stays visible.  One report row per attempt.
    """
    from caseledger.plans.reload import reload_report, staging_validator
    feeds = _feeds(spark, folder)
    wh = new_warehouse(spark, "atomic_reload_staging")
    wh.reset_tables(["stg_world"])
    tagged = ingest.world_candidates(feeds.api_documents, feeds.object_listing, feeds.province_reports,
                                     feeds.country_series, feeds.archive_lines)
    accepted = tagged.filter(F.col("reason").isNull()).select(*STG_WORLD_COLUMNS, F.col("feed").alias("load_id"))
    attempts = [("full_load", accepted), ("province_only", accepted.filter(F.col("load_id") == "province"))]
    results = []
    for name, frame in attempts:
        result = wh.reload("stg_world", frame, validate=staging_validator(wh, "stg_world"))
        results.append((name, result, wh.read("stg_world").count()))
    return reload_report(spark, results)


def custom_feed(spark, folder):
    """Province lines handed to a caller's clean-and-load function, here normalise and append.

    Rows that staging cannot hold go to quarantine with their reason.
    """
    from caseledger.plans.custom import run_custom_feed
    from caseledger.operators.conform import tag_world
    wh = new_warehouse(spark, "custom_feed")
    wh.reset_tables(["stg_world", "quarantine_world"])

    def clean(lines: DataFrame) -> DataFrame:
        return tag_world(normalize_province_report(lines)).withColumn("feed", F.lit("province"))

    def load(tagged: DataFrame) -> DataFrame:
        ingest.load_feed(wh, tagged, "province", "stg_world", "quarantine_world", STG_WORLD_COLUMNS)
        return wh.read("stg_world")

    return run_custom_feed(_feeds(spark, folder).province_reports, clean, load)


# -- models ----------------------------------------------------------------------------------

def fit_growth_curve_per_country(spark, folder):
    from caseledger.models.growth import fit_growth_curves
    return fit_growth_curves(_feeds(spark, folder).country_series)


def reproduction_number_estimate(spark, folder):
    from caseledger.models.reproduction import reproduction_number
    return reproduction_number(_feeds(spark, folder).country_series)


def forecast_country_cases(spark, folder):
    from caseledger.models.forecast import forecast_country_cases as forecast
    return forecast(_feeds(spark, folder).country_series)


def backtest_country_forecasts(spark, folder):
    """The seven-day forecast at every past week, beside what happened and the week before."""
    from caseledger.models.backtest import backtest_forecasts
    return backtest_forecasts(_feeds(spark, folder).country_series)


def cluster_country_curves(spark, folder):
    from caseledger.models.clusters import cluster_curves
    return cluster_curves(_feeds(spark, folder).country_series)


def table_row_counts(spark, folder):
    """Row counts of both staging tables and the seven dimensions after a full load."""
    wh = built_warehouse(spark, folder, "table_row_counts")
    names = ["stg_world", "stg_us", *WORLD_DIMENSIONS, *US_DIMENSIONS]
    return quality.row_counts({name: wh.read(name) for name in names})


def preview_staging(spark, folder):
    """Both staging tables after a load, in one stated order with row positions."""
    from caseledger.plans.review import preview_staging as preview
    wh = staged_warehouse(spark, folder, "preview_staging")
    return preview({name: wh.read(name) for name in ("stg_world", "stg_us")})


def load_manifest(spark, folder):
    """What a full load from empty tables did with the rows of every object, document and archive member."""
    from caseledger.plans.manifest import write_manifest
    return write_manifest(staged_warehouse(spark, folder, "load_manifest"), _feeds(spark, folder))


def quarantine_summary(spark, folder):
    """Rows that each ingest job rejects, by feed and reason."""
    from caseledger.plans.review import quarantine_summary as summary
    return summary(_feeds(spark, folder))
