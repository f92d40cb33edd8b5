"""Models trained on the click history before a cutoff date and scored on the rest."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hoptally.graph.edges import build_referral_edges
from hoptally.models.automation import score_clients
from hoptally.models.country import predict_countries
from hoptally.models.first_visit import train_and_score
from hoptally.models.forecast import forecast_week
from hoptally.models.popularity import predict_first_day_clicks
from hoptally.models.recommendations import recommend_referrers
from hoptally.models.reviewed_visitors import classify_visitors
from hoptally.models.rhythms import cluster_hourly_profiles
from hoptally.operators.clicks import is_logged_before, extract_clicks, extract_visits
from hoptally.operators.visitors import compare_ranks_without_bots
from hoptally.plans.inputs import read_history_clicks
from hoptally.session import new_work_dir
from hoptally.sources.datasets import read_dataset

CUTOFF = date(2024, 2, 26)


def first_visit_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the first-visit probability of each click on or after the cutoff."""
    model_path = new_work_dir(spark, "first-visit-model")
    scored = train_and_score(read_history_clicks(spark, data_dir), cutoff, model_path)
    return scored.select("line_id", "first_visit", "probability")


def missing_country_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the country for records that lack one or fall on or after the cutoff."""
    return predict_countries(
        extract_visits(read_dataset(spark, data_dir, "redirect_log")), cutoff
    )


def host_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast hourly clicks per regularly visited destination for one week from the cutoff."""
    return forecast_week(read_history_clicks(spark, data_dir), cutoff)


def link_popularity_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict first-day clicks for links whose first day is in the week starting at the cutoff."""
    return predict_first_day_clicks(
        read_history_clicks(spark, data_dir), cutoff, cutoff + timedelta(days=5)
    )


def host_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group destinations into four clusters by hourly traffic profile."""
    return cluster_hourly_profiles(read_history_clicks(spark, data_dir))


def referrer_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten new referrers per destination based on referrals before the cutoff."""
    training_clicks = read_history_clicks(spark, data_dir).filter(
        is_logged_before(cutoff)
    )
    return recommend_referrers(build_referral_edges(training_clicks))


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score for each combination of user agent, location and referrer."""
    return score_clients(read_history_clicks(spark, data_dir))


def reviewed_visitor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each visitor's probability of crawling or click inflation from analyst labels."""
    log = read_dataset(spark, data_dir, "visitor_log")
    return classify_visitors(log, read_dataset(spark, data_dir, "click_reviews"))


def inflated_host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each destination's daily rank with and without suspected bot traffic."""
    clicks = extract_clicks(read_dataset(spark, data_dir, "visitor_log"))
    return compare_ranks_without_bots(clicks, reviewed_visitor_model(spark, data_dir))
