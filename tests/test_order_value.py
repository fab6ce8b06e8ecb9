import decimal
import json

from pulsegrid.operators import customers

MESSAGE = "topic string, partition int, offset long, timestamp timestamp, value string"


def messages(spark, values):
    """Made-up messages, each delivered twice."""
    rows = [("t", i % 2, i, None, v if isinstance(v, str) else json.dumps(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows * 2, MESSAGE)


def view(account, ts, channel, page="home"):
    return {"common": {"mid": "m", "uid": account, "ch": channel}, "page": page and {"page_id": page}, "ts": ts}


def order(order_id, account, es, kind="INSERT"):
    return {"table": "ORDER_INFO", "type": kind, "es": es, "data": [{"id": order_id, "user_id": account, "total_amount": "9.90"}]}


def test_scores_follow_the_share_of_lower_values(spark):
    amounts = [0, 0, 0, 5, 5, 7, 12_345, 20_000, 20_000.5, 10 ** 9, 3]
    days = [None, "", "2024-01-01", "2024-01-01", "2023-12-31", "2024-02-01", None, "2025-01-01", "2024-01-02", "2024-01-03", "2024-01-03"]
    rows = [(i, i, "1001", False, decimal.Decimal(str(a)), d) for i, (a, d) in enumerate(zip(amounts, days))]
    rows += [(50, 1, "1003", False, decimal.Decimal(1), None), (51, 2, "1001", True, decimal.Decimal(1), None), (52, None, None, False, None, None)]
    orders = spark.createDataFrame(rows, "order_id long, user_id long, order_status string, deleted boolean, total_amount decimal(38,2), create_time_text string")
    found = {r["user_id"]: r for r in customers.value_scores(orders).collect()}
    share = lambda values, own: 1 + 5 * sum(v < own for v in values) // len(values)
    ranked = ["" if d is None else "+" + d for d in days]
    assert [found[i]["monetary"] for i in range(11)] == [share(amounts, a) for a in amounts]
    assert [found[i]["recency"] for i in range(11)] == [share(ranked, d) for d in ranked]
    assert {r["frequency"] for r in found.values()} == {1} and len(found) == 11
    assert customers.value_scores(orders.limit(0)).count() == 0
