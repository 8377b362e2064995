import json
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN, make_df
from tests.compare import run_duckdb_query
from triplake.functions import formats
from triplake.functions.names import PERIOD_COLUMNS
from triplake.operators.metrics import MEASURES
from triplake.plans import dashboard, sql


def test_format_two_decimals_matches_python_float_rounding(spark):
    rng = random.Random(0)
    values = [
        *(thousandths / 1000 for thousandths in range(-3000, 3000)),
        *(eighths / 8 for eighths in range(64)),
        *(rng.uniform(-1, 1) * 10 ** rng.randint(-5, 18) for _ in range(3000)),
        -0.0,
        5e-324,
        70011409.26,
        1234567890123456.75,
        2.0**62,
        1e22,
        NAN,
        INF,
        -INF,
        2.0**63,
        -(2.0**63),
        1e23,
        1.7976931348623157e308,
        *(rng.random() * 10**power for power in range(19, 308)),
    ]
    values_df = make_df(
        spark, "value double", [{"value": value} for value in [*values, None]]
    )
    formatted = [
        row[0]
        for row in values_df.select(
            formats.format_two_decimals(F.col("value"))
        ).collect()
    ]
    assert formatted == [*(f"{value:.2f}" for value in values), "N/A"]


def test_format_count_adds_thousands_separators(spark):
    counts_df = make_df(
        spark, "n bigint", [{"n": n} for n in (0, 999, 1234567, 2**63 - 1, None)]
    )
    formatted = [
        row[0] for row in counts_df.select(formats.format_count(F.col("n"))).collect()
    ]
    assert formatted == ["0", "999", "1,234,567", "9,223,372,036,854,775,807", "N/A"]


def expected_payload(response: dict, lake_keys: dict) -> dict | None:
    period = {name: response[name] for name in PERIOD_COLUMNS}
    if response["status"] == "ready":
        non_finite_strings = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
        measures = {
            name: non_finite_strings.get(str(response[name]), response[name])
            for name in MEASURES
        }
        return period | measures if response["has_metrics"] else None
    if response["status"] == "processing_triggered":
        message = "The file was handed over for processing."
        return {
            "success": True,
            "message": message,
            "source": lake_keys["archive_key"],
            "destination": lake_keys["raw_key"],
        }
    searched_keys = {
        name: lake_keys[name]
        for name in ("file_name", "archive_key", "raw_key", "output_prefix")
    }
    return period | searched_keys | {"archive_exists": False, "output_exists": False}


@pytest.mark.parametrize("export", ["awkward", "sf0.01"])
def test_payloads_contain_expected_fields_for_each_status(
    spark, data_root, awkward_export, export
):
    export_dir = awkward_export if export == "awkward" else data_root / export
    keys_by_request = {
        row["request_id"]: row
        for row in run_duckdb_query(
            export_dir, sql.get_statement("build_lake_keys")
        ).to_pylist()
    }
    expected = {
        response["request_id"]: (
            response["status"],
            expected_payload(response, keys_by_request[response["request_id"]]),
        )
        for response in run_duckdb_query(
            export_dir, sql.get_statement("answer_requests")
        ).to_pylist()
    }

    rows = dashboard.response_payloads_json(spark, str(export_dir)).collect()

    assert len(rows) == len(expected)
    assert {
        row.request_id: (row.status, row.payload and json.loads(row.payload))
        for row in rows
    } == expected
    assert {status for status, _ in expected.values()} == {
        "ready",
        "processing_triggered",
        "not_found",
    }
