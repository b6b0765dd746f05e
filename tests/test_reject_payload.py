"""JSON copies of rejected rows, parsed and compared with an independent preparation in DuckDB."""

import json
import math
import os

import pytest

from salesflow import jobs
from salesflow.reference_sql import SQL_DIR
from tests.compare import duck_rows

KEYS = ["fecha", "producto", "categoria", "cantidad", "precio_unitario", "total", "cliente_id", "region",
        "vendedor", "notas"]


def expected_rejects(data_dir, dedupe: bool):
    fragment = (SQL_DIR / "_prepared_feed.sql").read_text()
    source = "ranked WHERE rn = 1 AND NOT valido" if dedupe else "prepared WHERE NOT valido"
    sql = (f"WITH opts AS (SELECT false AS faithful),\n{fragment}\nSELECT row_pos, epoch_ms(fecha) AS fecha, "
           f"producto, categoria, cantidad, precio_unitario, total, cliente_id, region, vendedor, notas FROM {source}")
    _, rows = duck_rows(data_dir, sql)
    return {r[0]: dict(zip(KEYS, r[1:])) for r in rows}


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name,dedupe", [("reject_payload", False), ("clean_sales_rejects", True)])
def test_payload_objects_match(spark, data_root, name, dedupe):
    data_dir = os.path.join(data_root, "sf0.01")
    want = expected_rejects(data_dir, dedupe)
    got = {r["row_pos"]: json.loads(r["raw_data"]) for r in getattr(jobs, name)(spark, data_dir).collect()}
    assert set(got) == set(want)
    for pos, obj in got.items():
        assert list(obj) == KEYS
        for k in KEYS:
            assert same(obj[k], want[pos][k]), (pos, k, obj[k], want[pos][k])
