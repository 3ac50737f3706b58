"""Inputs that earlier slipped through or got lost."""

from speechframe.operators import scoring


def test_only_strict_json_is_scored(spark):
    # Request bodies made up for this test.
    bodies = ['{"data": [[1, 2.5]]}', '{"data": [[1, 2]]} more', "{'data': [[1, 2]]}", '{"data": [[1, NaN]]}', '{"data": [["NaN", 1]]}', None]
    rows = [(i, None, None, b) for i, b in enumerate(bodies)]
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, deployment string, body string")
    found = scoring.parse_requests(requests, 2).where("reason is null").collect()
    assert [r["request_id"] for r in found] == [0]
