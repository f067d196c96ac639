"""Tests for looking up history features that requests omit."""

from __future__ import annotations

from pyspark.sql.functions import lit

from careledger.operators.request_history import with_stored_history
from careledger.operators.requests import get_valid_requests, validate_requests
from tests.rows import (
    KNOWN_VALUES,
    make_request_body,
    claim,
    day,
    patient,
    records,
    make_request,
    table,
    visit,
)


def test_history_lookups_do_not_scan_request_body(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    visits = [visit(i, visit_date=day(i)) for i in range(3)]
    stored_records = records(session, [patient(1)], visits, list(map(claim, range(3))))
    requests_df = table(
        session, "scoring_requests", [make_request("r", make_request_body())]
    ).withColumn("visit_id", lit(2))
    enriched_df = with_stored_history(
        get_valid_requests(validate_requests(requests_df, KNOWN_VALUES)), stored_records
    )
    enriched_df.explain()
    read_schemas = [
        line.partition("ReadSchema")[2]
        for line in capsys.readouterr().out.splitlines()
        if "FileScan" in line
    ]
    assert (
        len(read_schemas) == 7
        and sum("request_body" in schema for schema in read_schemas) == 1
    )
    assert enriched_df.select(
        "prior_visit_count", "doctor_load_30d", "provider_prior_claim_count"
    ).collect() == [(2, 2, 2)]
