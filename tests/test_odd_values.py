"""Single odd values that must not stop a job."""

from salesflow.functions import strip_ws
from salesflow.functions.dates import canonical_date_text
from salesflow.operators.profile import source_profile
from salesflow.operators.rejects import reject_payload_parse


def test_text_with_bars_is_no_date(spark):
    df = spark.createDataFrame([("I|x",), ("I|2024|1|2||||",), ("A|2024|1|2",), ("2024-01-02",)], "fecha string")
    got = [r[0] for r in df.select(canonical_date_text(strip_ws(df.fecha))).collect()]
    assert got[:3] == [None, None, None] and got[3] is not None


def test_number_beyond_double_is_text(spark):
    df = spark.createDataFrame([("1e999",)], "cantidad string")
    assert [r["tipo"] for r in source_profile(df, ["cantidad"]).collect()] == ["string"]


def test_dates_out_of_range_in_rejects_are_null(spark):
    # Made-up payload: the date is in nanoseconds instead of milliseconds.
    rows = [(1, "a", '{"fecha":1704153600000000000}'), (2, "a", '{"fecha":1704153600000}')]
    got = {r["id"]: r["fecha"] for r in reject_payload_parse(spark.createDataFrame(rows, "id int, execution_id string, raw_data string")).collect()}
    assert got[1] is None and str(got[2]) == "2024-01-02"
