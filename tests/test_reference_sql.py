"""Jobs whose result DuckDB can state, compared with that SQL over the same tables."""

import os

import duckdb
import pytest

from mailrisk.plans import analytics, batch, gateway, labels, lists

TABLES = ("raw_mail", "gateway_verdicts", "analyst_labels", "rule_lists")

CASES = [
    (lists.load_rule_list, lists.RULE_LIST_ENTRIES_SQL),
    (batch.dedupe_raw_mail, batch.DEDUPED_RAW_MAIL_SQL),
    (batch.split_rejects, batch.REJECTS_SQL),
    (analytics.exact_duplicate_messages, analytics.EXACT_DUPLICATES_SQL),
    (analytics.late_arrival_report, analytics.LATE_ARRIVALS_SQL),
    (labels.current_analyst_labels, labels.CURRENT_LABELS_SQL),
    (gateway.resolve_weights, gateway.RESOLVED_WEIGHTS_SQL),
    (gateway.rescore_gateway_verdicts, gateway.RESCORED_GATEWAY_SQL),
    (gateway.gateway_coverage, gateway.GATEWAY_COVERAGE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    want = _bag(c.execute(sql).fetchall())
    got = _bag(job(spark, path).collect())
    assert len(got) == len(want)
    assert got == want
