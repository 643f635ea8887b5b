"""External popularity signals: page views and search interest during a contestant's season."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    lower,
    min_by,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    trunc,
    unix_date,
    when,
    zip_with,
)

from cutline.execution import stack
from cutline.functions import markup
from cutline.functions.numeric import rounded_sort_key, correlation, null_as_zero
from cutline.functions.text import calendar_date
from cutline.functions.windows import average_rank
from cutline.keys import CONTESTANT, NAME
from cutline.operators.distributions import QUANTILES
from cutline.operators.membership import prefilter_by_keys
from cutline.operators.revisions import get_latest_records
from cutline.operators.scenarios import with_columns_evaluated_once, expand_scenarios
from cutline.settings import SignalSettings
from cutline.sources import payloads

ARTICLE_DAY = ["article", "view_date"]
FETCH_ORDER = ["fetched_at", "fetch_id"]
# On a timestamp tie, a response that has not been loaded yet takes precedence over a stored row.
COUNT_ORDER = ["fetched_at", "is_response", "fetch_id", "entry_no"]
WINDOW_COLUMNS = ["window_start", "window_end"]
_AIR_DATE_FIELDS = ("first_aired", "last_aired")
_DAYS_PER_BUCKET = 8


def infobox_fields(pages: DataFrame) -> DataFrame:
    """Return the first value for each season and lowercased field name, both raw and with markup stripped."""
    lines = markup.field_lines(payloads.page_text(col("payload")))
    line = col("line")
    return (
        pages.select("season", posexplode(lines).alias("line_no", "line"))
        .groupBy("season", markup.field_name(line).alias("field_name"))
        .agg(min_by(markup.field_value(line), "line_no").alias("raw_value"))
        .withColumn("clean_value", markup.clean_markup(col("raw_value")))
    )


def season_windows(pages: DataFrame, settings: SignalSettings) -> DataFrame:
    """Return each season's air dates and a buffered date window, capped at the day before the run date."""
    page_texts = with_columns_evaluated_once(
        pages, text=payloads.page_text(col("payload"))
    )
    fields = array(
        *(markup.infobox_field(col("text"), name) for name in _AIR_DATE_FIELDS)
    )
    # Chain higher-order functions so that the regex chain is evaluated only once per field.
    dates = transform(
        zip_with(fields, transform(fields, markup.clean_markup), markup.date_text),
        calendar_date,
    )
    first_aired = col("aired")[0]
    last_aired = col("aired")[1]
    has_air_dates = first_aired.isNotNull() & last_aired.isNotNull()
    last_full_day = lit(settings.run_date - timedelta(days=1))
    return with_columns_evaluated_once(page_texts, aired=dates).select(
        "season",
        "page_title",
        first_aired.alias("first_aired"),
        last_aired.alias("last_aired"),
        when(has_air_dates, date_sub(first_aired, settings.buffer_days)).alias(
            "window_start"
        ),
        when(
            has_air_dates,
            least(date_add(last_aired, settings.buffer_days), last_full_day),
        ).alias("window_end"),
    )


def resolve_articles(responses: DataFrame, show_name: str) -> DataFrame:
    """Resolve each name to the first hit in its latest search whose title does not contain the show's name.

    Searches that included the show's name take priority. Names with no eligible hit are dropped.
    """

    def is_eligible_title(title: Column) -> Column:
        return ~lower(title).contains(lower(lit(show_name)))

    hit_no = col("hit_no")
    searches = (
        payloads.search_results(responses)
        .withColumn(
            "hit_no",
            array_position(transform("titles", is_eligible_title), True).cast("int"),
        )
        .select(
            "subject",
            "kind",
            "response_id",
            hit_no,
            get("titles", hit_no - 1).alias("article"),
        )
    )
    priority = array_position(lit(list(payloads.SEARCH_KINDS)), col("kind"))
    return (
        get_latest_records(searches, ["subject", "kind"], ["response_id"])
        .filter(hit_no > 0)
        .groupBy(col("subject").alias(NAME))
        .agg(
            min_by("article", priority).alias("article"),
            min_by("kind", priority).alias("search_kind"),
            min_by(hit_no, priority).alias("hit_no"),
        )
    )


def with_windows(
    contestants: DataFrame, pages: DataFrame, settings: SignalSettings
) -> DataFrame:
    """Filter contestants to the configured season range and add each season's date window."""
    if settings.first_season is not None:
        contestants = contestants.filter(col("season") >= settings.first_season)
    if settings.last_season is not None:
        contestants = contestants.filter(col("season") <= settings.last_season)
    return contestants.join(
        season_windows(pages, settings).select("season", *WINDOW_COLUMNS),
        "season",
        "left",
    )


def _bucket(day: str) -> Column:
    return floor(unix_date(day) / _DAYS_PER_BUCKET)


def _explode_day_buckets(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per date `bucket` that it overlaps."""
    valid_windows = windows.filter(col("window_start") <= col("window_end"))
    return valid_windows.withColumn(
        "bucket", explode(sequence(*map(_bucket, WINDOW_COLUMNS)))
    )


def _distinct_windows(requests: DataFrame, subject: str) -> DataFrame:
    """Deduplicate and bucket the windows so that each subject and window pair is processed only once."""
    return _explode_day_buckets(requests.select(subject, *WINDOW_COLUMNS).distinct())


def join_points_to_windows(
    requests: DataFrame, points: DataFrame, subject: str, day: str
) -> DataFrame:
    """Range join time series points to the distinct windows requested for their subject."""
    candidates = _distinct_windows(requests, subject).join(
        points.withColumn("bucket", _bucket(day)), [subject, "bucket"]
    )
    return candidates.filter(col(day).between(*map(col, WINDOW_COLUMNS)))


def prefilter_by_windows(
    requests: DataFrame, fetches: DataFrame, subject: str, day: str
) -> DataFrame:
    """Add `bucket` and keep the fetched rows that may fall in a window for their subject, without shuffling them."""
    return prefilter_by_keys(
        fetches.withColumn("bucket", _bucket(day)),
        _explode_day_buckets(requests).select(subject, "bucket"),
    )


def _latest_in_windows(
    requests: DataFrame, fetches: DataFrame, subject: str, day: str, value: str
) -> DataFrame:
    """Return the latest fetched value for each day in each distinct subject and window pair.

    Unrequested subjects and days are filtered out during the scan. The remaining rows are partially aggregated by
    subject and date bucket before a single shuffle, as that is also the join key. Bucketing spreads a hot subject
    across many tasks to limit skew, and matches its days only against nearby windows.
    """
    window_buckets = _distinct_windows(requests, subject)
    join_key = [subject, "bucket"]
    day_offset = pmod(unix_date(day), lit(_DAYS_PER_BUCKET))
    fetch = struct(*FETCH_ORDER, value)
    latest_by_day = array(
        *(F.max(when(day_offset == i, fetch)) for i in range(_DAYS_PER_BUCKET))
    ).alias("days")
    date = date_from_unix_date(
        (col("bucket") * _DAYS_PER_BUCKET + col("place")).cast("int")
    )
    return (
        prefilter_by_windows(requests, fetches, subject, day)
        .groupBy(*join_key)
        .agg(latest_by_day)
        .join(window_buckets, join_key)
        .select(*join_key, *WINDOW_COLUMNS, posexplode("days").alias("place", "fetch"))
        .filter(col("fetch").isNotNull() & date.between(*map(col, WINDOW_COLUMNS)))
        .select(subject, *WINDOW_COLUMNS, f"fetch.{value}")
    )


def _summarize_windows(
    requests: DataFrame,
    values: DataFrame,
    subject: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    stats = values.groupBy(subject, *WINDOW_COLUMNS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    # Requests with a null subject or window bypass the join: they cannot match and would skew it on a few keys.
    has_join_key = col(subject).isNotNull() & col("window_end").isNotNull()
    return stack(
        [
            requests.filter(has_join_key).join(
                stats, [subject, *WINDOW_COLUMNS], "left"
            ),
            requests.filter(~has_join_key),
        ]
    )


def daily_views(page_views: DataFrame) -> DataFrame:
    """Deduplicate page views, keeping the latest fetch for each article and day."""
    return get_latest_records(page_views, ARTICLE_DAY, FETCH_ORDER)


def page_view_signals(
    requests: DataFrame, page_views: DataFrame, settings: SignalSettings
) -> DataFrame:
    """Aggregate each contestant's page views over the covered days of their window, using each day's latest fetch.

    `requests` must have the article and window columns, and should be materialized.
    """
    views = null_as_zero(col("view_count"))
    metrics = {
        "pageviews_sum": F.sum(views),
        "pageviews_mean": avg(views),
        "pageviews_max": F.max(views),
    }
    covered_views = page_views.filter(col("view_date") >= settings.coverage_start)
    daily_counts = _latest_in_windows(
        requests, covered_views, *ARTICLE_DAY, "view_count"
    )
    status = (
        when(
            col("article").isNull() | col("window_end").isNull(),
            "missing_title_or_window",
        )
        .when(col("window_end") < settings.coverage_start, "out_of_coverage")
        .when(col("days").isNull(), "no_items")
        .otherwise("ok")
    )
    return _summarize_windows(
        requests, daily_counts, "article", {**metrics, "days": count("*")}
    ).select(
        *CONTESTANT,
        "article",
        *WINDOW_COLUMNS,
        status.alias("pageviews_status"),
        *metrics,
        null_as_zero(col("days")).alias("pageviews_days"),
    )


def search_trend_signals(
    requests: DataFrame, trend_points: DataFrame, geo: str
) -> DataFrame:
    """Aggregate search interest in each contestant's name for one region, over their window in `requests`."""
    regional_points = trend_points.filter(col("geo") == geo).withColumnRenamed(
        "keyword", NAME
    )
    points = _latest_in_windows(
        requests, regional_points, NAME, "point_date", "interest"
    )
    interest = col("interest").cast("double")
    metrics = {
        "trends_sum": F.sum(interest),
        "trends_mean": avg(interest),
        "trends_max": F.max(interest),
    }
    status = (
        when(col("window_end").isNull(), "missing_window")
        .when(col("points").isNull(), "empty")
        .otherwise("ok")
    )
    return _summarize_windows(
        requests, points, NAME, {**metrics, "points": count("*")}
    ).select(
        *CONTESTANT,
        *WINDOW_COLUMNS,
        status.alias("trends_status"),
        null_as_zero(col("points")).alias("n_points"),
        *metrics,
    )


def latest_stored_counts(page_views: DataFrame) -> DataFrame:
    """Return the latest stored count per article and day, with the ordering columns to compare it with new rows."""
    return daily_views(page_views).select(
        *ARTICLE_DAY,
        null_as_zero(col("view_count")).alias("view_count"),
        "fetched_at",
        lit(False).alias("is_response"),
        "fetch_id",
        lit(0).alias("entry_no"),
    )


def latest_response_counts(responses: DataFrame) -> DataFrame:
    """Return the latest response entry per article and day, with the same schema as `latest_stored_counts`."""
    entries = payloads.view_entries(responses).withColumnRenamed(
        "response_id", "fetch_id"
    )
    return get_latest_records(
        entries.withColumn("is_response", lit(True)), ARTICLE_DAY, COUNT_ORDER
    )


def monthly_profile(page_views: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Profile stored rows by month: counts, min/max and approximate quantiles (relative rank error <= 1/accuracy)."""
    quantiles = percentile_approx("view_count", list(QUANTILES.values()), accuracy)
    return page_views.groupBy(trunc("view_date", "month").alias("month_start")).agg(
        count("*").alias("n_rows"),
        count_if(isnull("view_count")).alias("n_missing"),
        F.min("view_count").alias("views_min"),
        F.max("view_count").alias("views_max"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def correlate_with_shares(
    shares: DataFrame, views: DataFrame, trends: DataFrame
) -> DataFrame:
    """Compute the Spearman correlation between each signal and the contestants' mean fan share, per season."""
    signals = {"page_views": "pageviews_mean", "search_trends": "trends_mean"}
    contestants = (
        shares.groupBy(*CONTESTANT)
        .agg(avg("fan_share").alias("support"))
        .join(views.select(*CONTESTANT, "pageviews_mean"), CONTESTANT, "left")
        .join(trends.select(*CONTESTANT, "trends_mean"), CONTESTANT, "left")
    )
    has_signal = col("signal").isNotNull()

    def rank_by(column: str) -> Column:
        rank_window = Window.partitionBy("season", "signal_name", has_signal).orderBy(
            rounded_sort_key(col(column), 9)
        )
        return when(has_signal, average_rank(rank_window))

    return (
        expand_scenarios(
            contestants,
            [
                {"signal_name": name, "signal": col(column)}
                for name, column in signals.items()
            ],
        )
        .withColumns(
            {"support_rank": rank_by("support"), "signal_rank": rank_by("signal")}
        )
        .groupBy("season", "signal_name")
        .agg(
            count("signal").alias("n_pairs"),
            F.round(correlation(col("support_rank"), col("signal_rank")), 9).alias(
                "rank_corr"
            ),
        )
    )
