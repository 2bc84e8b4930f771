"""What the batch jobs write, with expected rows written out. All messages are made up for the tests."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from mailrisk.plans import batch
from mailrisk.plans.analysis import analyses
from tests.mail import message, multipart, raw_table

PHISH = multipart([("From", '"Bank, Inc." <no-reply@bank.example>'), ("To", "c@corp.example"), ("Subject", 'urgent "news", now')],
                  [("text/plain", "hello", []), ("text/html", '<a href="http://10.0.0.1/x">a</a><a href="ftp://f">b</a>', []),
                   ("application/x", b"data", ['Content-Disposition: attachment; filename="a.exe"'])], subtype="mixed")
PLAIN = message([("Authentication-Results", "spf=pass")], "see http://a.example/x\x1cy and http://a.example/z")


def test_folder_batch_writes_one_csv_row_per_file(spark, tmp_path):
    (tmp_path / "mail" / "deep").mkdir(parents=True)
    for name, content in (("deep/a.eml", PHISH), ("b.eml", PLAIN), ("c.EML", PLAIN), ("d.txt", PLAIN)):
        (tmp_path / "mail" / name).write_bytes(content)
    lines = spark.createDataFrame([], "list_name string, line_no int, line string")
    rows = batch.batch_summary_files(spark, str(tmp_path / "mail"), lines, str(tmp_path / "out")).collect()
    # Fired: subject keyword 8, other host 9, no authentication 6, executable 10, generic sender 6, address in URL 8: 47 of 120.
    assert sorted(tuple(r) for r in rows) == [
        ("a.eml", '"Bank, Inc." <no-reply@bank.example>', 'urgent "news", now', 39, "LOW", 6, 1, 1),
        ("b.eml", "N/A", "N/A", 0, "SAFE", 0, 2, 0)]
    (tmp_path / "none").mkdir()
    assert batch.batch_summary_files(spark, str(tmp_path / "none"), lines, str(tmp_path / "unused")) is None
    assert not (tmp_path / "unused").exists()


def test_reports_hold_the_whole_analysis(spark):
    found = analyses(raw_table(spark, [PHISH, PLAIN]))
    documents = {r.message_id: json.loads(r.json) for r in batch.analysis_json(found).collect()}
    assert documents[1]["score"] == 39 and documents[1]["headers"]["To"] == "c@corp.example"
    assert documents[1]["detection_results"]["EXECUTABLE_ATTACHMENT"]["triggered"] is True
    assert documents[1]["attachments"][0]["filename"] == "a.exe" and len(documents[2]["detection_results"]) == 15
    reports = {r.message_id: r.report for r in batch.text_reports(found, F.lit(datetime(2026, 3, 1, 12))).collect()}
    assert reports[2].split("\n") == [
        "PHISHING RISK REPORT", "File:     m2.eml", "From:     N/A", "To:       N/A", "Subject:  N/A", "Date:     N/A", "Score:    0/100 (SAFE)",
        "Rules:    0 of 15 fired", "  Aucune regle declenchee", "Indicators: 2 URLs, 0 addresses, 0 relay IPs, 0 attachments", "Generated: 2026-03-01T12:00:00"]
    assert "(weight 10)" in reports[1] and "Rules:    6 of 15 fired" in reports[1]
    summary = {r.message_id: tuple(r)[1:] for r in batch.summary_rows(found).collect()}
    assert summary[1] == ("m1.eml", '"Bank, Inc." <no-reply@bank.example>', 'urgent "news", now', 39, "LOW", 6, 1, 1)
