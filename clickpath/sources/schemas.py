"""Explicit schemas of the input tables.

Reading with a declared schema keeps types stable (``date`` stays text, ids
stay strings with their leading zeros) and lets new upstream fields appear
without breaking the jobs: Parquet columns not named here are simply not read.
"""

from __future__ import annotations

PRODUCT_LINE = (
    "STRUCT<productSKU: STRING, v2ProductName: STRING, v2ProductCategory: STRING, "
    "productVariant: STRING, productPrice: BIGINT, productQuantity: BIGINT, "
    "productRevenue: BIGINT, localProductRevenue: BIGINT>"
)

HIT = (
    "STRUCT<hitNumber: BIGINT, time: BIGINT, hour: BIGINT, minute: BIGINT, "
    "isInteraction: BOOLEAN, type: STRING, "
    "page: STRUCT<pagePath: STRING, hostname: STRING, pageTitle: STRING>, "
    "eCommerceAction: STRUCT<action_type: STRING, step: BIGINT, option: STRING>, "
    f"product: ARRAY<{PRODUCT_LINE}>>"
)

WEB_SESSIONS = (
    "fullVisitorId STRING, visitId BIGINT, visitNumber BIGINT, visitStartTime BIGINT, "
    "date STRING, channelGrouping STRING, "
    "totals STRUCT<visits: BIGINT, hits: BIGINT, pageviews: BIGINT, timeOnSite: BIGINT, "
    "bounces: BIGINT, transactions: BIGINT, transactionRevenue: BIGINT, newVisits: BIGINT, "
    "totalTransactionRevenue: BIGINT>, "
    "trafficSource STRUCT<source: STRING, medium: STRING, campaign: STRING, keyword: STRING, "
    "referralPath: STRING>, "
    "device STRUCT<browser: STRING, operatingSystem: STRING, isMobile: BOOLEAN, "
    "deviceCategory: STRING>, "
    "geoNetwork STRUCT<continent: STRING, country: STRING, city: STRING>, "
    f"hits ARRAY<{HIT}>"
)

FEED_PRODUCT_LINE = (
    "STRUCT<productSKU: STRING, v2ProductName: STRING, v2ProductCategory: STRING, "
    "productPrice: BIGINT, productQuantity: BIGINT, localProductRevenue: BIGINT>"
)

HIT_STREAM = (
    "hit_id BIGINT, fullVisitorId STRING, visitId BIGINT, visitNumber BIGINT, "
    "visitStartTime BIGINT, date STRING, hitNumber BIGINT, hit_ts TIMESTAMP, "
    "received_at TIMESTAMP, newVisits BIGINT, channelGrouping STRING, source STRING, "
    "medium STRING, deviceCategory STRING, country STRING, type STRING, pagePath STRING, "
    f"action_type STRING, product ARRAY<{FEED_PRODUCT_LINE}>"
)

PREDICTION_LOG = (
    "run_id BIGINT, model_name STRING, model_version STRING, scored_at TIMESTAMP, "
    "unique_session_id STRING, fullVisitorId STRING, visitId BIGINT, "
    "predicted_will_buy_on_return_visit BIGINT, "
    "predicted_will_buy_on_return_visit_probs ARRAY<STRUCT<label: BIGINT, prob: DOUBLE>>"
)

PRODUCT_CATALOG = (
    "productSKU STRING, v2ProductName STRING, v2ProductCategory STRING, brand STRING, "
    "list_price_micros BIGINT, currency STRING, is_active BOOLEAN, updated_at TIMESTAMP"
)

SCHEMAS = {
    "web_sessions": WEB_SESSIONS,
    "hit_stream": HIT_STREAM,
    "prediction_log": PREDICTION_LOG,
    "product_catalog": PRODUCT_CATALOG,
}
