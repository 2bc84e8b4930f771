"""Analytics on a few made-up messages, with expected rows written out."""

import pytest

from mailrisk.plans import analytics, labels

MAIL = [
    (1, "m1", b"From: Bank <a@shop.example>\nReply-To: b@Other.test (office)\n\nhttp://paypa1.com/x http://fine.example/"),
    (2, "m1", b"From: a@shop.example\nReply-To: c@other.test\n\nhttp://paypa1.com/y"),
    (3, "m1", b"From: a@shop.example\nReply-To: <a@SHOP.example>\n\nhello"),
    (4, "m2", b"From: a@shop.example\n\nhello"),
    (5, "m2", b"From: x@listed.test\nReply-To: nobody\n\nhello"),
    (5, "m2", b"From: x@listed.test\nReply-To: nobody\n\nhello"),
]


@pytest.fixture(scope="module")
def mail_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("mail")
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    write(MAIL, "message_id long, mailbox string, content binary", "raw_mail")
    write([("brands", 1, " PayPal.com "), ("suspicious_domains", 1, "listed.test"), ("suspicious_domains", 2, "# x")],
          "list_name string, line_no int, line string", "rule_lists")
    spark.sql("""SELECT * FROM VALUES (9L, '\tPhish\n', 'ann', TIMESTAMP '2026-01-02 00:00:00')
                 AS t(message_id, label, analyst, labeled_at)""").write.parquet(str(root / "analyst_labels.parquet"))
    return str(root)


def test_reply_to_mismatch(spark, mail_dir):
    rows = analytics.reply_to_mismatch(spark, mail_dir).orderBy("message_id").collect()
    assert [(r.message_id, r.mailbox, r.sender_domain, r.reply_to_domain, r.group_messages) for r in rows] == [
        (1, "m1", "shop.example", "other.test", 2), (2, "m1", "shop.example", "other.test", 2)]


def test_lookalike_authorities(spark, mail_dir):
    rows = analytics.lookalike_authority_join(spark, mail_dir).collect()
    assert [tuple(r) for r in rows] == [("paypa1.com", "paypal.com", 1, 2)]


def test_suspicious_domain_senders(spark, mail_dir):
    assert [r.message_id for r in analytics.suspicious_domain_senders(spark, mail_dir).collect()] == [5]


def test_labels_lose_all_outer_white_space(spark, mail_dir):
    assert [r.label for r in labels.current_analyst_labels(spark, mail_dir).collect()] == ["phish"]


def test_rules_without_labelled_messages_still_have_rows(spark, mail_dir):
    rows = labels.rule_precision_vs_labels(spark, mail_dir).orderBy("rule_no").collect()
    assert [(r.rule_no, r.tp, r.fn, r.precision) for r in rows] == [(i, 0, 0, None) for i in range(1, 16)]


def test_keywords_count_once_per_message_and_field(spark, tmp_path):
    mail = [(1, b"Subject: Urgent urgent\n\nwire it"), (2, b"Subject: hi\n\nURGENT wire, wire"), (2, b"Subject: hi\n\nURGENT wire, wire"),
            (3, None)]
    spark.createDataFrame(mail, "message_id long, content binary").write.parquet(f"{tmp_path}/raw_mail.parquet")
    lists = [("keywords", i, k) for i, k in enumerate(["urgent", "wire", "absent", "wire"])]
    spark.createDataFrame(lists, "list_name string, line_no int, line string").write.parquet(f"{tmp_path}/rule_lists.parquet")
    rows = analytics.keyword_hit_counts(spark, str(tmp_path)).orderBy("keyword").collect()
    assert [tuple(r) for r in rows] == [("absent", 0, 0), ("urgent", 1, 1), ("wire", 0, 2)]
