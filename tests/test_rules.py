"""Each rule on messages built to fire it or keep it quiet, with its exact reason.

All messages are made up for the tests.
"""

import pytest

from mailrisk import config
from mailrisk.plans.analysis import analyses
from tests.mail import message, multipart, raw_table

AUTH = ("Authentication-Results", "mx; spf=pass")
SENDER = ("From", "Pat <pat@corp.example>")


def plain(body="", subject="Lunch", extra=(), sender=SENDER, auth=True):
    headers = [sender, ("To", "me@corp.example"), ("Subject", subject)] + list(extra)
    if auth:
        headers.append(AUTH)
    return message(headers, body)


def html_mail(html, text="hello"):
    return multipart([SENDER, ("Subject", "Lunch"), AUTH],
                     [("text/plain; charset=utf-8", text, []), ("text/html; charset=utf-8", html, [])])


CASES = [
    # (rule name, message bytes, triggered, reason)
    ("SUSPICIOUS_KEYWORDS_SUBJECT", plain(subject="URGENT: account suspended at PayPal"), True,
     "Mots-cles trouves : urgent, suspended, paypal"),
    ("SUSPICIOUS_KEYWORDS_SUBJECT", plain(subject="Team meeting"), False, "OK"),
    ("SUSPICIOUS_KEYWORDS_SUBJECT", plain(subject="=?utf-8?b?dXJnZW50?="), False, "OK"),
    ("SUSPICIOUS_KEYWORDS_BODY", plain("please verify and confirm, it is urgent"), True,
     "Mots-cles trouves : verify, confirm, urgent"),
    # The third keyword ends exactly at character 2,000; then one character later.
    ("SUSPICIOUS_KEYWORDS_BODY", plain("verify confirm " + "x" * 1980 + "prize"), True,
     "Mots-cles trouves : verify, confirm, prize"),
    ("SUSPICIOUS_KEYWORDS_BODY", plain("verify confirm " + "x" * 1981 + "prize"), False, "OK"),
    ("PASSWORD_REQUEST", plain("please reset your password here"), True, "Demande de mot de passe detectee"),
    ("PASSWORD_REQUEST", plain("please reset\nyour password here"), False, "OK"),
    # Parsing turns a bare CR of the message text into LF; inside an encoded part it survives.
    ("PASSWORD_REQUEST", multipart([SENDER, ("Subject", "x"), AUTH], [
        ("text/plain", "please reset\ryour password here".encode(), [])]), True,
     "Demande de mot de passe detectee"),
    ("SENSITIVE_DATA_REQUEST", plain("card expiration date"), True, "Demande de donnees sensibles detectee"),
    ("SENSITIVE_DATA_REQUEST", plain("send your IBAN"), True, "Demande de donnees sensibles detectee"),
    ("SENSITIVE_DATA_REQUEST", plain("ibanez guitars"), False, "OK"),
    ("ARTIFICIAL_URGENCY", plain("card expiration date"), False, "OK"),
    ("ARTIFICIAL_URGENCY", plain("act now, this is urgent and will be closed"), True,
     "3 indicateurs d'urgence trouves"),
    ("ARTIFICIAL_URGENCY", plain("urgent urgent"), False, "OK"),
    ("DOMAIN_MISMATCH", plain("see http://a.test/x", sender=("From", "u@a.test")), False, "OK"),
    ("DOMAIN_MISMATCH", plain("see http://www.a.test/x", sender=("From", "u@a.test")), True,
     "URL www.a.test != expediteur a.test"),
    ("DOMAIN_MISMATCH", plain("see http://A.test/x", sender=("From", "u@a.test")), True,
     "URL A.test != expediteur a.test"),
    ("DOMAIN_MISMATCH", plain("see http://a.test:80/x", sender=("From", "u@a.test")), True,
     "URL a.test:80 != expediteur a.test"),
    ("DOMAIN_MISMATCH", plain("no links"), False, "N/A"),
    ("DOMAIN_MISMATCH", plain("see http://a.test/", sender=("From", "nobody")), False, "N/A"),
    ("DOMAIN_LOOKALIKE", plain("see http://paypal.com/"), False, "OK"),
    ("DOMAIN_LOOKALIKE", plain("see http://paypa1.com/"), True, "Lookalikes : paypa1.com (vs paypal.com)"),
    ("DOMAIN_LOOKALIKE", plain("see http://PayPal.com/"), True, "Lookalikes : PayPal.com (vs paypal.com)"),
    ("DOMAIN_LOOKALIKE", plain("see http://www.paypa1.com/"), False, "OK"),
    ("NO_AUTHENTICATION", plain("hi", auth=False), True, "Pas de header Authentication-Results"),
    ("NO_AUTHENTICATION", plain("hi"), False, "OK"),
    ("SPF_FAIL", plain("hi", auth=False, extra=[("Authentication-Results", "mx; SPF=neutral; spf=fail")]),
     True, "SPF echoue"),
    ("SPF_FAIL", plain("hi", auth=False, extra=[("Authentication-Results", "mx; spf=pass dkim=fail")]),
     False, "OK"),
    ("SPF_FAIL", plain("hi", auth=False, extra=[("Authentication-Results", "spf=softfail")]), True, "SPF softfail"),
    ("SUSPICIOUS_HTML", html_mail("<p>x</p><iframe src=x></iframe><script>1</script>"), True,
     "Balise <script> detectee"),
    ("SUSPICIOUS_HTML", html_mail("<iframe></iframe>"), True, "Balise <iframe> detectee"),
    ("SUSPICIOUS_HTML", html_mail('<img src=x ONLOAD="a()"><b onclick=1>'), True, "Attribut onload detecte"),
    ("SUSPICIOUS_HTML", html_mail('<a href="JavaScript:go()">x</a>'), True, "javascript: dans href"),
    ("SUSPICIOUS_HTML", html_mail("<!-- <script>x</script> --><p>clean</p>"), False, "OK"),
    ("SUSPICIOUS_HTML", plain("<script>x</script>", extra=[("Content-Type", "text/html")]), False,
     "OK (pas de HTML)"),
    ("SHORT_URL", plain("go https://microsoft.com/ now"), True, "URL raccourcie : https://microsoft.com/"),
    ("SHORT_URL", plain("go https://Bit.ly/abc now"), True, "URL raccourcie : https://Bit.ly/abc"),
    ("SHORT_URL", plain("go https://example.test/"), False, "OK"),
    ("SUSPICIOUS_SENDER", plain("hi", sender=("From", "u@a.test (Sam)")), True, "Domaine invalide : a.test (sam)"),
    ("SUSPICIOUS_SENDER", plain("hi", sender=("From", "No-Reply <n@corp.example>")), True,
     "Expediteur generique/suspect"),
    ("SUSPICIOUS_SENDER", message([("Subject", "x"), AUTH], "hi"), False, "OK"),
    ("IP_IN_URL", plain("go https://a.test/?r=http://1.2.3.4"), True, "IP dans URL : https://a.test/?r=http://1.2.3.4"),
    ("IP_IN_URL", plain("go https://a.test/"), False, "OK"),
    ("ENCODING_OBFUSCATION", multipart([SENDER, ("Subject", "x"), AUTH], [
        ("text/plain", "ends with xn", []), ("text/html", "--starts", [])]), True, "Punycode detecte (xn--)"),
    ("ENCODING_OBFUSCATION", plain("a%2Fb"), True, "Encodage URL suspect"),
    ("ENCODING_OBFUSCATION", plain("100% sure"), False, "OK"),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    raw = raw_table(spark, [c[1] for c in CASES])
    rows = analyses(raw, config.DEFAULT_CONFIG).select("message_id", "detection_results").collect()
    return {r.message_id: {v.name: v for v in r.detection_results} for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule_case(verdicts, i):
    name, _, triggered, reason = CASES[i]
    v = verdicts[i + 1][name]
    assert (v.triggered, v.reason) == (triggered, reason)


def test_every_message_has_fifteen_verdicts_in_catalog_order(verdicts):
    for by_name in verdicts.values():
        assert list(by_name) == list(config.RULE_NAMES)


def test_executable_attachment_ignores_the_danger_flag(spark):
    mail = multipart([SENDER, ("Subject", "x"), AUTH], [
        ("text/plain", "see attached", []),
        ("application/octet-stream", b"data", ['Content-Disposition: attachment; filename=".exe"'])],
        subtype="mixed")
    row = analyses(raw_table(spark, [mail])).first()
    v = {x.name: x for x in row.detection_results}["EXECUTABLE_ATTACHMENT"]
    assert v.triggered and v.reason == "Fichier dangereux : .exe"
    assert row.attachments[0].is_dangerous is False


def test_zero_length_message_scores_only_missing_authentication(spark):
    row = analyses(raw_table(spark, [b""])).first()
    assert [r.name for r in row.triggered_rules] == ["NO_AUTHENTICATION"]
    assert (row.score, row.risk_level) == (5, "SAFE")
