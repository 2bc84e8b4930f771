"""The fifteen phishing rules as Spark expressions over the ``messages`` table.

Each ``rule_*`` function returns a ``struct<triggered boolean, reason string>``
column. :func:`features` first projects the lower-cased fields that several rules
share, so each is computed once per row. :func:`evaluate` builds all fifteen
verdicts in catalog order in one projection: no rule short-circuits another,
and nothing shuffles.

Keyword and brand lists are configuration (a few hundred entries at most); they
are folded into the plan as literals rather than joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.config import DetectionConfig
from mailrisk.functions import columns as C

FEATURES = ("lc_subject", "lc_from", "lc_text", "lc_html", "lc_auth", "body_window")


def features(messages: DataFrame) -> DataFrame:
    """Adds the lower-cased subject, sender, text, HTML, auth value and keyword window."""
    lowered, window = C.built_once("rule features", lambda: ({
        "lc_subject": F.lower(F.col("headers.Subject")),
        "lc_from": F.lower(F.col("headers.From")),
        "lc_text": F.lower(F.col("body.full_text")),
        "lc_html": F.lower(F.col("body.full_html")),
        "lc_auth": F.lower(F.col("authentication.raw")),
    }, F.substring("lc_text", 1, config.BODY_KEYWORD_WINDOW)))
    return messages.withColumns(lowered).withColumn("body_window", window)


def verdict(triggered: Column, reason: Column) -> Column:
    return F.struct(triggered.alias("triggered"), reason.alias("reason"))


def _fire(cond: Column, reason: Column | str) -> Column:
    reason = F.lit(reason) if isinstance(reason, str) else reason
    return verdict(cond, F.when(cond, reason).otherwise(F.lit("OK")))


def _keyword_reason(hits: Column) -> Column:
    return F.concat(F.lit("Mots-cles trouves : "), F.array_join(F.slice(hits, 1, 3), ", "))


def keyword_hits(text: Column, cfg: DetectionConfig) -> Column:
    return C.hits_of(text, cfg.keywords)


def rule_keywords_subject(cfg: DetectionConfig) -> Column:
    """At least one keyword is a substring of the lower-cased subject."""
    hits = keyword_hits(F.col("lc_subject"), cfg)
    return _fire(F.size(hits) > 0, _keyword_reason(hits))


def body_keyword_hits(cfg: DetectionConfig) -> Column:
    return keyword_hits(F.col("body_window"), cfg)


def rule_keywords_body(cfg: DetectionConfig) -> Column:
    """Three or more keywords in the first 2,000 characters of the text body."""
    hits = body_keyword_hits(cfg)
    return _fire(F.size(hits) >= 3, _keyword_reason(hits))


def rule_password_request(cfg: DetectionConfig = None) -> Column:
    """The text body asks for a password or credentials."""
    cond = C.any_guarded_rlike(F.col("lc_text"), config.PASSWORD_PATTERNS)
    return _fire(cond, "Demande de mot de passe detectee")


def rule_sensitive_data(cfg: DetectionConfig = None) -> Column:
    """The text body asks for card, bank or identity numbers."""
    cond = C.any_guarded_rlike(F.col("lc_text"), config.SENSITIVE_PATTERNS)
    return _fire(cond, "Demande de donnees sensibles detectee")


def urgency_count() -> Column:
    """Number of distinct urgency patterns matching the text body."""
    t = F.col("lc_text")
    total = None
    for p in config.URGENCY_PATTERNS:
        one = C.guarded_rlike(t, p).cast("int")
        total = one if total is None else total + one
    return total


def rule_urgency(cfg: DetectionConfig = None) -> Column:
    """At least two different urgency patterns match the text body."""
    n = urgency_count()
    return _fire(n >= 2, F.concat(n.cast("string"), F.lit(" indicateurs d'urgence trouves")))


def rule_domain_mismatch(cfg: DetectionConfig = None) -> Column:
    """Some URL authority is not a substring of the sender domain."""
    sd = F.col("sender_domain")
    urls = F.col("urls")
    offending = F.filter(urls, lambda u: F.startswith(u, F.lit("http")) & F.contains(u, F.lit("//"))
                         & ~F.contains(sd, C.url_authority(u)))
    first = C.url_authority(F.get(offending, 0))
    not_applicable = (F.size(urls) == 0) | sd.isNull()
    triggered = ~not_applicable & (F.size(offending) > 0)
    reason = (F.when(not_applicable, F.lit("N/A"))
              .when(triggered, F.concat(F.lit("URL "), first, F.lit(" != expediteur "), sd))
              .otherwise(F.lit("OK")))
    return verdict(triggered, reason)


def lookalike_pairs(authorities: Column, brands) -> Column:
    """'AUTHORITY (vs BRAND)' for each authority, then each brand, at edit distance 1 or 2."""
    brand_array = F.array(*[F.lit(b) for b in brands]) if brands else F.array().cast("array<string>")
    return F.flatten(F.transform(authorities, lambda a: F.transform(
        F.filter(brand_array, lambda b: F.levenshtein(a, b, 2).between(1, 2)),
        lambda b: F.concat(a, F.lit(" (vs "), b, F.lit(")")))))


def rule_domain_lookalike(cfg: DetectionConfig) -> Column:
    """Some URL authority is one or two edits away from a protected brand domain."""
    pairs = lookalike_pairs(F.col("authorities"), cfg.brands)
    return _fire(F.size(pairs) > 0,
                 F.concat(F.lit("Lookalikes : "), F.array_join(F.slice(pairs, 1, 3), ", ")))


def rule_no_authentication(cfg: DetectionConfig = None) -> Column:
    """No usable Authentication-Results header."""
    return _fire(~F.col("authentication.has_auth"), "Pas de header Authentication-Results")


def spf_outcome() -> Column:
    """'fail', 'softfail' or 'neutral' as the SPF rule reads the auth value, else null."""
    a = F.col("lc_auth")
    return (F.when(F.contains(a, F.lit("spf=fail")), F.lit("fail"))
            .when(F.contains(a, F.lit("spf=softfail")), F.lit("softfail"))
            .when(F.contains(a, F.lit("spf=neutral")), F.lit("neutral")))


def rule_spf_fail(cfg: DetectionConfig = None) -> Column:
    """The authentication value reports an SPF fail, softfail or neutral result."""
    o = spf_outcome()
    reason = (F.when(o == "fail", F.lit("SPF echoue"))
              .when(o == "softfail", F.lit("SPF softfail"))
              .when(o == "neutral", F.lit("SPF neutral"))
              .otherwise(F.lit("OK")))
    return verdict(o.isNotNull(), reason)


def rule_suspicious_html(cfg: DetectionConfig = None) -> Column:
    """Script or iframe elements, event attributes or javascript: links in the HTML body."""
    tags, attrs, links = F.col("html_tags"), F.col("html_attrs"), F.col("html_links")
    reason = (F.when(F.col("body.full_html") == F.lit(""), F.lit("OK (pas de HTML)"))
              .when(F.array_contains(tags, "script"), F.lit("Balise <script> detectee"))
              .when(F.array_contains(tags, "iframe"), F.lit("Balise <iframe> detectee")))
    for attr in config.EVENT_ATTRIBUTES:
        reason = reason.when(F.array_contains(attrs, attr), F.lit(f"Attribut {attr} detecte"))
    reason = reason.when(F.exists(links, lambda h: F.contains(h, F.lit("javascript:"))),
                         F.lit("javascript: dans href")).otherwise(F.lit("OK"))
    triggered = ~reason.isin("OK", "OK (pas de HTML)")
    return verdict(triggered, reason)


def rule_short_url(cfg: DetectionConfig = None) -> Column:
    """A URL contains a link-shortener name anywhere."""
    def short(u):
        lu = F.lower(u)
        cond = None
        for s in config.SHORTENER_NAMES:
            c = F.contains(lu, F.lit(s))
            cond = c if cond is None else cond | c
        return cond
    first = F.get(F.filter("urls", short), 0)
    return _fire(first.isNotNull(), F.concat(F.lit("URL raccourcie : "), first))


def rule_executable_attachment(cfg: DetectionConfig = None) -> Column:
    """An attachment name ends with a dangerous extension (the danger flag is not read)."""
    def dangerous(a):
        name = F.lower(a["filename"])
        cond = None
        for e in config.DANGEROUS_EXTENSIONS:
            c = F.endswith(name, F.lit(e))
            cond = c if cond is None else cond | c
        return cond
    first = F.get(F.filter("attachments", dangerous), 0)["filename"]
    return _fire(first.isNotNull(), F.concat(F.lit("Fichier dangereux : "), first))


def rule_suspicious_sender(cfg: DetectionConfig = None) -> Column:
    """A generic sender, or a sender domain without a valid top-level domain."""
    f = F.col("lc_from")
    sd = F.col("sender_domain")
    generic = f.rlike(C.any_regex(config.SENDER_PATTERNS))
    invalid = F.contains(f, F.lit("@")) & ~sd.rlike(C.py_regex(config.TLD_PATTERN))
    reason = (F.when(generic, F.lit("Expediteur generique/suspect"))
              .when(invalid, F.concat(F.lit("Domaine invalide : "), sd))
              .otherwise(F.lit("OK")))
    return verdict(generic | invalid, reason)


def rule_ip_in_url(cfg: DetectionConfig = None) -> Column:
    """A URL holds a scheme followed by a dotted quad, anywhere."""
    pattern = C.py_regex(config.IP_URL_PATTERN)
    first = F.get(F.filter("urls", lambda u: u.rlike(pattern)), 0)
    return _fire(first.isNotNull(), F.concat(F.lit("IP dans URL : "), first))


def rule_encoding_obfuscation(cfg: DetectionConfig = None) -> Column:
    """Punycode or suspicious percent codes in the text body followed by the HTML body."""
    s = F.concat(F.col("lc_text"), F.col("lc_html"))
    puny = F.contains(s, F.lit("xn--"))
    pct = None
    for code in config.PERCENT_CODES:
        c = F.contains(s, F.lit(code))
        pct = c if pct is None else pct | c
    reason = (F.when(puny, F.lit("Punycode detecte (xn--)"))
              .when(pct, F.lit("Encodage URL suspect"))
              .otherwise(F.lit("OK")))
    return verdict(puny | pct, reason)


# Rule builders in catalog order.
RULES = (
    rule_keywords_subject, rule_keywords_body, rule_password_request, rule_sensitive_data,
    rule_urgency, rule_domain_mismatch, rule_domain_lookalike, rule_no_authentication,
    rule_spf_fail, rule_suspicious_html, rule_short_url, rule_executable_attachment,
    rule_suspicious_sender, rule_ip_in_url, rule_encoding_obfuscation,
)


def verdicts(cfg: DetectionConfig = config.DEFAULT_CONFIG) -> Column:
    """All fifteen verdicts in catalog order: array<struct<rule_no, name, triggered, reason, weight>>."""
    return C.built_once(("verdicts", cfg), lambda: _build_verdicts(cfg))


def _build_verdicts(cfg: DetectionConfig) -> Column:
    items = []
    for no, (name, builder) in enumerate(zip(config.RULE_NAMES, RULES), start=1):
        v = builder(cfg)
        items.append(F.struct(
            F.lit(no).alias("rule_no"), F.lit(name).alias("name"),
            v["triggered"].alias("triggered"), v["reason"].alias("reason"),
            F.lit(cfg.weight_of(name)).alias("weight")))
    return F.array(*items)


def evaluate(messages: DataFrame, cfg: DetectionConfig = config.DEFAULT_CONFIG) -> DataFrame:
    """Adds ``detection_results``: the fifteen verdicts of each message."""
    return features(messages).withColumn("detection_results", verdicts(cfg)).drop(*FEATURES)


def verdict_rows(evaluated: DataFrame) -> DataFrame:
    """The verdicts table: one row per message and rule."""
    return evaluated.select("message_id", F.inline("detection_results"))
