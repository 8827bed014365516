"""Check every job that can be expressed in SQL against its reference query."""

import pytest

from tallyfit.plans.accounts import revenue
from tallyfit.plans.births import records
from tallyfit.plans.campaign import response
from tallyfit.plans.cars import adverts
from tallyfit.plans.credit import exploration, uploads
from tallyfit.plans.credit import preparation as credit_preparation
from tallyfit.plans.listings import profile, reshape
from tallyfit.plans.price import location, log_model, preparation
from tallyfit.plans.trials import spend
from tallyfit.plans.wine import profile as wine_profile
from tallyfit.plans.wine import regression
from tallyfit.streaming import trials
from tests.brute_force import assert_same_rows

REFERENCE_QUERIES = {
    adverts.advert_text_fields: "text_fields",
    adverts.car_advert_clean: "cleaned_adverts",
    adverts.car_formula_score: "formula_prices",
    credit_preparation.credit_features: "encoded_applications",
    credit_preparation.credit_prepare: "prepared_applications",
    exploration.credit_class_boxes: "class_boxes",
    exploration.credit_level_crosstab: "level_crosstab",
    exploration.credit_nearest_centroid: "nearest_segment",
    exploration.credit_risk_flags: "risk_flags",
    exploration.credit_roc_curve: "roc_points",
    exploration.credit_standing_crosstab: "standing_crosstab",
    location.price_location_f_scores: "location_f_scores",
    log_model.log_price_features: "log_features",
    preparation.listing_clean: "cleaned_listings",
    preparation.listing_features: "price_features",
    profile.area_grouping_agreement: "area_agreement",
    profile.listing_column_profile: "column_profile",
    profile.listing_histograms: "histograms",
    profile.listing_level_counts: "level_counts",
    profile.listing_numeric_profile: "numeric_profile",
    profile.neighbourhood_price_stats: "neighbourhood_prices",
    profile.neighbourhood_scorecard: "neighbourhood_ranks",
    profile.price_box_stats: "price_boxes",
    profile.price_percentile_outliers: "price_outliers",
    profile.price_trend_lines: "price_trends",
    records.birth_features: "filled_births",
    records.birth_ingest: "parsed_births",
    regression.wine_transform_search: "transform_lines",
    reshape.listing_append_feed: "listings_with_feed",
    reshape.listing_complete_rows: "complete_rows",
    reshape.listing_sorted_export: "sorted_listings",
    reshape.neighbourhood_coverage: "place_coverage",
    response.campaign_chi2_scores: "chi2_scores",
    response.campaign_ingest: "parsed_calls",
    revenue.shipment_group_stats: "shipment_values",
    revenue.unit_revenue_share: "revenue_shares",
    revenue.vendor_revenue_sql: "vendor_offers",
    spend.spend_ecdf: "spend_steps",
    trials.trial_stream_monitor: "arm_totals",
    uploads.credit_nearest_applications: "nearest_applications",
    uploads.credit_request_ingest: "parsed_requests",
    wine_profile.wine_correlation_matrix: "correlations",
    wine_profile.wine_pair_density: "pair_counts",
    wine_profile.wine_scalers: "scaled_readings",
    wine_profile.wine_zscore_outliers: "zscore_outliers",
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query(job, run, defined):
    assert_same_rows(run(job), defined(REFERENCE_QUERIES[job]))


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize(
    "job",
    [
        preparation.listing_clean,
        credit_preparation.credit_prepare,
        revenue.unit_revenue_share,
    ],
)
def test_large_table_plan_matches_reference_query(job, spark, data_dir, defined):
    assert_same_rows(
        job(spark, data_dir).toArrow().to_pandas(), defined(REFERENCE_QUERIES[job])
    )
