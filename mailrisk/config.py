"""Rule catalog, default lists and thresholds.

Everything a scoring run depends on lives in one immutable :class:`DetectionConfig`.
The defaults reproduce the standard fifteen-rule phishing heuristic set; callers
replace lists (for example keywords loaded from the ``rule_lists`` table) with
:func:`dataclasses.replace`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The fifteen rules in catalog order, with their weights (the weights sum to 120).
RULE_CATALOG: tuple[tuple[str, int], ...] = (
    ("SUSPICIOUS_KEYWORDS_SUBJECT", 8),
    ("SUSPICIOUS_KEYWORDS_BODY", 7),
    ("PASSWORD_REQUEST", 10),
    ("SENSITIVE_DATA_REQUEST", 10),
    ("ARTIFICIAL_URGENCY", 8),
    ("DOMAIN_MISMATCH", 9),
    ("DOMAIN_LOOKALIKE", 9),
    ("NO_AUTHENTICATION", 6),
    ("SPF_FAIL", 8),
    ("SUSPICIOUS_HTML", 7),
    ("SHORT_URL", 7),
    ("EXECUTABLE_ATTACHMENT", 10),
    ("SUSPICIOUS_SENDER", 6),
    ("IP_IN_URL", 8),
    ("ENCODING_OBFUSCATION", 7),
)

RULE_NAMES: tuple[str, ...] = tuple(name for name, _ in RULE_CATALOG)
RULE_WEIGHTS: dict[str, int] = dict(RULE_CATALOG)

# Weight given to a verdict whose rule name is not in the catalog.
UNKNOWN_RULE_WEIGHT = 5

# Keywords used when no keyword list is configured (or the configured one is empty).
DEFAULT_KEYWORDS: tuple[str, ...] = (
    "verify", "confirm", "urgent", "action required", "click here",
    "update payment", "suspended", "locked", "compromised",
    "reset password", "confirm identity", "verify account",
    "dear customer", "dear client", "prize", "claim",
    "limited time", "act now", "banking", "paypal",
    "amazon", "apple", "microsoft", "google",
)

# Protected brand domains checked by the look-alike rule, in order.
BRAND_DOMAINS: tuple[str, ...] = (
    "google.com", "amazon.com", "apple.com", "microsoft.com",
    "paypal.com", "facebook.com", "chase.com", "netflix.com",
    "linkedin.com", "twitter.com", "instagram.com", "yahoo.com",
)

# Attachment extensions treated as dangerous.
DANGEROUS_EXTENSIONS: tuple[str, ...] = (
    ".exe", ".bat", ".scr", ".vbs", ".js", ".cmd", ".msi", ".ps1", ".wsf", ".hta",
)

# Link-shortener names searched anywhere in a lower-cased URL.
SHORTENER_NAMES: tuple[str, ...] = (
    "bit.ly", "tinyurl.com", "goo.gl", "ow.ly", "t.co", "is.gd", "buff.ly", "cutt.ly",
)

# Regular expressions of the password-request rule.
PASSWORD_PATTERNS: tuple[str, ...] = (
    r"reset.*password", r"confirm.*password", r"verify.*password",
    r"update.*credentials", r"enter.*password", r"mot de passe",
)

# Regular expressions of the sensitive-data rule.
SENSITIVE_PATTERNS: tuple[str, ...] = (
    r"social\s*security", r"credit\s*card", r"card\s*number",
    r"cvv", r"expir", r"bank\s*account",
    r"\bssn\b", r"\biban\b", r"numero\s*de\s*carte",
)

# Regular expressions of the urgency rule; each counts once.
URGENCY_PATTERNS: tuple[str, ...] = (
    r"\burgent\b", r"\bimmediately\b", r"\basap\b",
    r"limited\s*time", r"act\s*now", r"click.*now",
    r"24\s*hour", r"will\s*be\s*closed", r"expire",
    r"dernier\s*avis", r"action\s*immediate",
)

# Generic sender patterns of the suspicious-sender rule.
SENDER_PATTERNS: tuple[str, ...] = (
    r"no-?reply", r"notification", r"\balert\b",
    r"\bsystem\b", r"\bsecurity\b", r"\badmin\b",
)

# A sender domain must end with a dot and two or more letters.
TLD_PATTERN = r"\.[a-z]{2,}$"

# A URL holding a scheme followed by a dotted quad.
IP_URL_PATTERN = r"https?://(?:[0-9]{1,3}\.){3}[0-9]{1,3}"

# Event-handler attributes of the suspicious-HTML rule, in order.
EVENT_ATTRIBUTES: tuple[str, ...] = ("onerror", "onload", "onclick", "onmouseover")

# Percent codes of the encoding-obfuscation rule.
PERCENT_CODES: tuple[str, ...] = ("%20", "%3d", "%2f", "%3a", "%40")

# Indicator patterns used by ingest (all case-sensitive).
ADDRESS_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
URL_PATTERN = r"https?://[^\s\x1c-\x1f\)>\]<\"']+"
IP_PATTERN = r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b"

# Risk levels, highest first: a score at or above the bound gets the level.
RISK_LEVELS: tuple[tuple[int, str], ...] = (
    (80, "CRITICAL"), (60, "HIGH"), (40, "MEDIUM"), (20, "LOW"), (0, "SAFE"),
)
LEVEL_NAMES: tuple[str, ...] = tuple(name for _, name in RISK_LEVELS)

# Number of characters of the text body searched by the body-keyword rule.
BODY_KEYWORD_WINDOW = 2000
# Number of characters of a body kept as its preview.
PREVIEW_CHARS = 500
# Score at and above which a message counts as high risk in reports.
HIGH_RISK_SCORE = 60


@dataclass(frozen=True)
class DetectionConfig:
    """Parameters of one scoring run. Lists are ordered: order decides reason texts."""

    keywords: tuple[str, ...] = DEFAULT_KEYWORDS
    brands: tuple[str, ...] = BRAND_DOMAINS
    weights: tuple[tuple[str, int], ...] = field(default=RULE_CATALOG)
    unknown_weight: int = UNKNOWN_RULE_WEIGHT

    def weight_of(self, name: str) -> int:
        return dict(self.weights).get(name, self.unknown_weight)

    def with_keywords(self, keywords) -> "DetectionConfig":
        """Replace the keyword list; an empty list falls back to the defaults."""
        kws = tuple(keywords)
        return DetectionConfig(kws or DEFAULT_KEYWORDS, self.brands, self.weights, self.unknown_weight)


DEFAULT_CONFIG = DetectionConfig()
