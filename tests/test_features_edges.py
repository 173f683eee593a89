"""Labels and feature sets on hand-built edge-case sessions.

The rows below are made up for the test: visits without hits, zero
transactions, first-visit purchases, boundary dates and NULL countries.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from clickpath.plans.features import (
    EVAL_RANGE,
    SCORE_RANGE,
    TRAIN_RANGE,
    basic_features_of,
    scoring_features_of,
    session_features_of,
)
from clickpath.plans.labels import LABEL, labels_of
from clickpath.sources.schemas import WEB_SESSIONS


def _hit(code, products=()):
    return {"hitNumber": 1, "time": 0, "hour": 0, "minute": 0, "isInteraction": True, "type": "PAGE",
            "page": {"pagePath": "/", "hostname": "h", "pageTitle": "t"},
            "eCommerceAction": {"action_type": code, "step": 1, "option": None},
            "product": [dict(productSKU=n, v2ProductName=n, v2ProductCategory=c, productVariant=None,
                             productPrice=1, productQuantity=q, productRevenue=r, localProductRevenue=r)
                        for n, c, q, r in products]}


def _row(visitor, visit, date, new, bounces, tos, pv, tx, country, hits):
    return {"fullVisitorId": visitor, "visitId": visit, "visitNumber": 1, "visitStartTime": visit, "date": date,
            "channelGrouping": "Direct",
            "totals": {"visits": 1, "hits": 1, "pageviews": pv, "timeOnSite": tos, "bounces": bounces,
                       "transactions": tx, "transactionRevenue": None, "newVisits": new,
                       "totalTransactionRevenue": None},
            "trafficSource": {"source": "s", "medium": "m", "campaign": None, "keyword": None, "referralPath": None},
            "device": {"browser": "b", "operatingSystem": "o", "isMobile": False, "deviceCategory": "desktop"},
            "geoNetwork": {"continent": "c", "country": country, "city": "x"},
            "hits": hits}


def _sessions(spark):
    rows = [
        _row("01", 100, "20160801", 1, None, 300, 5, None, "US", [_hit("0"), _hit("5"), _hit("2", [("Cam", "Home", None, None)])]),
        _row("01", 200, "20170715", None, None, 600, 9, 1, "US", [_hit("6", [("Cam", "Home", 2, 250000000)])]),
        _row("02", 300, "20170430", 1, 1, None, 1, None, None, [_hit("0")]),
        _row("03", 400, "20170501", 1, None, 120, None, 1, "DE", [_hit("3"), _hit("6", [("Tee", "Apparel", 3, 59970000)])]),
        _row("04", 500, "20170630", 1, 1, None, 1, None, "DE", []),
        _row("04", 600, "20170701", None, None, 30, 2, 0, "DE", [_hit("2", [("Mug", "Home", None, None)])]),
        _row("05", 700, "20170801", 1, None, 45, 2, None, "FR", [_hit("1")]),
        _row("06", 800, "20170702", None, None, 90, 3, 2, "US", None),
    ]
    return spark.createDataFrame(rows, WEB_SESSIONS)


def test_labels(spark):
    got = {r["fullVisitorId"]: r[LABEL] for r in labels_of(_sessions(spark)).collect()}
    assert got == {"01": 1, "02": 0, "03": 0, "04": 0, "05": 0, "06": 1}


def test_basic_features_keep_hitless_visits(spark):
    s = _sessions(spark)
    train = sorted(tuple(r) for r in basic_features_of(s, TRAIN_RANGE).collect())
    assert train == [(0, 300, 1), (1, 0, 0)]
    evaluate = sorted(tuple(r) for r in basic_features_of(s, EVAL_RANGE).collect())
    assert evaluate == [(0, 120, 0), (1, 0, 0)]


def test_session_features(spark):
    s = _sessions(spark)
    train = {r["latest_ecommerce_progress"]: r for r in session_features_of(s, TRAIN_RANGE).collect()}
    assert set(train) == {5, 0}
    assert train[0]["country"] == "" and train[5][LABEL] == 1
    evaluate = session_features_of(s, EVAL_RANGE).collect()
    assert len(evaluate) == 1 and evaluate[0]["latest_ecommerce_progress"] == 6
    assert evaluate[0]["pageviews"] is None


def test_scoring_features_keep_leading_zeros_and_last_day(spark):
    out = scoring_features_of(_sessions(spark), SCORE_RANGE).collect()
    assert [(r["unique_session_id"], r["latest_ecommerce_progress"]) for r in out] == [("05-700", 1)]


def test_malformed_action_codes_are_ignored(spark):
    s = _sessions(spark)
    odd = spark.createDataFrame([_row("07", 900, "20170101", 1, None, 5, 2, None, "US",
                                      [_hit(" 2"), _hit("6.0"), _hit("undefined"), _hit("")])], WEB_SESSIONS)
    rows = session_features_of(s.unionByName(odd), TRAIN_RANGE).filter(F.col("time_on_site") == 5).collect()
    assert rows[0]["latest_ecommerce_progress"] == 2
