"""Join the match table back to the feed's ad lines and aggregate spend by standardized advertiser."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lead, least, lit, when

from concilio.functions.dates import week_start
from concilio.functions.names import match_key
from concilio.operators.lookup import join_lookup
from concilio.plans.brands.feed import conform_feed, has_placeholder_name
from concilio.workspace import checkpoint

STANDARD_COLUMNS = ("decision", "match_scope", "clean_brand", "master_advertiser")


def standardize_lines(
    feed: DataFrame, matches: DataFrame, columns: Sequence[str] = STANDARD_COLUMNS
) -> DataFrame:
    """Add ``brand_key`` and the match table's ``columns`` to each ad line, nulling blanks and placeholders."""
    spelling_lookup = (
        feed.select("feed_brand")
        .distinct()
        .withColumn("brand_key", match_key("feed_brand"))
        .join(matches.select("brand_key", *columns), "brand_key", "left")
    )
    return (
        join_lookup(conform_feed(feed), spelling_lookup, ["feed_brand"], null_safe=True)
        .withColumn("unnamed", has_placeholder_name())
        .selectExpr(
            *feed.columns,
            "brand_key",
            *(f"IF(unnamed, NULL, nullif({name}, '')) AS {name}" for name in columns),
        )
    )


def aggregate_spend_by_advertiser(
    feed: DataFrame, matches: DataFrame, rate_history: DataFrame
) -> DataFrame:
    """Aggregate line counts and USD spend by standardized advertiser, country and month.

    Spend is summed exactly per week in its original currency, then converted at the latest rate as of that week.
    Lines with no rate or no spend are counted as unconverted.
    """
    rates = checkpoint(
        _forward_fill_weekly_rates(rate_history), last_week="string(max(week_date))"
    )
    # Lines dated after the end of the rate history use the last available rate.
    last_week = lit(rates.measures["last_week"]).cast("date")
    rate_week = when(
        expr("ad_date IS NOT NULL"), least(week_start("ad_date"), last_week)
    )
    weekly_spend = (
        standardize_lines(feed, matches, ["master_advertiser"])
        .groupBy(
            "master_advertiser",
            "country",
            expr("trunc(ad_date, 'month') AS ad_month"),
            expr("'USD' || currency AS pair"),
            rate_week.alias("week_date"),
        )
        .agg(
            expr("count(*) AS lines"),
            expr("count(spend) AS priced"),
            expr("sum(spend) AS spend"),
        )
    )
    return (
        weekly_spend.join(rates.hint(), ["pair", "week_date"], "left")
        .withColumn("rate", expr("IF(pair = 'USDUSD', 1D, rate)"))
        .groupBy("master_advertiser", "country", "ad_month")
        .agg(
            expr("sum(lines) AS n_lines"),
            expr("sum(lines - IF(rate IS NULL, 0, priced)) AS n_unconverted"),
            expr("coalesce(sum(spend / rate), 0D) AS spend_usd"),
        )
    )


def _forward_fill_weekly_rates(rate_history: DataFrame) -> DataFrame:
    """Forward-fill each positive rate to every Monday before the next rate, so the as-of join becomes an equi-join."""
    valid_rates = rate_history.filter("rate > 0").select("pair", "week_date", "rate")
    next_rate_date = lead("week_date").over(
        Window.partitionBy("pair").orderBy("week_date")
    )
    valid_until = coalesce(
        next_rate_date - 7, valid_rates.agg(F.max("week_date")).scalar()
    )
    return valid_rates.withColumn("until", valid_until).selectExpr(
        "pair",
        "explode(sequence(week_date, until, INTERVAL 7 DAYS)) AS week_date",
        "rate",
    )
