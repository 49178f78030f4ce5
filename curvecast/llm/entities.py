"""Detect fixed-format PII and credentials with regular expressions, using only Spark SQL.

A *mention* is a text span matching one of the ``ENTITY_PATTERNS``. Each of its *parts* is either a typed entity, such
as an email's local part or the digits of a phone number, or context to preserve, such as a country code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# European country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "UA",
    31: "MT",
}

# English street name suffixes.
STREET_SUFFIXES = "Avenue Ave Boulevard Blvd Lane Road Rd Street"

NAME_KINDS = ("given", "family")
NUMBER_KINDS = ("card", "iban", "phone", "ssn")

# Excludes scripts that don't separate words with spaces, so numbers embedded in such text are still detected.
_ALPHANUMERIC = "0-9A-Za-zÀ-ÖØ-öø-ɏΆ-ԯ"
STARTS = f"(?<![{_ALPHANUMERIC}])"
ENDS = f"(?![{_ALPHANUMERIC}])"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}{1,40}+(?:-\p{Lu}\p{L}{1,40}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_LABEL = f"[{_ALPHANUMERIC}-]{{1,63}}+"
_IBAN = "|".join(
    rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES.items()
)
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"(?::\p{XDigit}{1,4}+)"
# Prefixes of global, link-local and private IPv6 addresses. These rarely match identifiers in source code.
_IPV6_SCOPE = r"[23]\p{XDigit}{3}|(?i:fe80|f[cd]\p{XDigit}{2})"
# Match a private key block, raw or inside a string literal, with optional header lines. It may be truncated.
_LINE_END = r"(?:\s|\\[nr])"
_BASE64 = "[A-Za-z0-9+/=]"
_PRIVATE_KEY_HEADER = rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----(?:\s++[\w-]++: .*+)*+{_LINE_END}*+"
_PRIVATE_KEY_BODY = rf"{_BASE64}++(?:{_LINE_END}++(?:{_BASE64}{{16,}}+|{_BASE64}++(?={_LINE_END}*+(?:-----END|=)|\z)))*+"
# Avoid false positives in prose, where "token:" or "secret:" is followed by an ordinary word.
_PLAIN_WORD = r"\p{Lu}?\p{Ll}{1,24}+(?:-\p{Ll}++)?\p{P}{0,3}+(?!\S)"
_SECRET_LABEL = rf"(?!(?i:token|secret) ?: ?{_PLAIN_WORD})(?i:passw(?:or)?d|token|secret|api[_-]?key)"

# Each entry is an ordered list of (kind, regex) parts, with kind None for context. Capturing groups are not allowed.
ENTITY_PATTERNS = [
    [
        ("mailbox", f"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+"),
        (None, "@"),
        ("domain", rf"{_LABEL}(?:\.{_LABEL}){{0,8}}"),
        (None, r"\.[A-Za-zЀ-ӿ]{2,24}+"),
    ],
    [(None, "AKIA|ASIA"), ("secret", "[A-Z0-9]{16}")],
    [(None, "gh[pousr]_|[rs]k_live_|sk-|xox[abp]-"), ("secret", "[A-Za-z0-9_-]{20,}+")],
    [(None, rf"{_SECRET_LABEL}[\"']? ?[=:] ?[\"']?"), ("secret", r"[^\s\"']{8,}+")],
    [(None, "eyJ"), ("secret", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]++")],
    [(None, "Bearer (?!eyJ)"), ("secret", r"(?=[A-Za-z]{0,19}+\d)[\w~+/=-]{20,}+")],
    [(None, _PRIVATE_KEY_HEADER), ("secret", _PRIVATE_KEY_BODY)],
    [("ip", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)")],
    [
        (None, _IPV6_SCOPE),
        (
            "ipv6",
            rf"(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}}+)(?!\.\d)",
        ),
    ],
    [
        (
            "mac",
            rf"(?:{_HEX_PAIR}:){{5}}{_HEX_PAIR}|(?=[\d-]{{0,16}}[A-Fa-f])(?:{_HEX_PAIR}-){{5}}{_HEX_PAIR}",
        )
    ],
    [("iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})")],
    [
        (
            "card",
            r"(?=\d)(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        )
    ],
    [("ssn", r"\d{3}-\d{2}-\d{4}")],
    [
        (None, r"(?:\+\d{1,3}[ .-]?)?"),
        ("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
    ],
    [(None, r"\+(?:\d{1,3}[ .-]|\d)"), ("phone", r"\(?\d(?:\)?[ .-]?\d){6,13}")],
    [
        ("street", rf"[1-9]\d{{0,4}}[A-Za-z]?(?: {_NAME}){{1,3}}"),
        (None, f" (?:{STREET_SUFFIXES.replace(' ', '|')})"),
    ],
]

ANY_ENTITY_PATTERN = (
    "(?:"
    + "|".join(
        "".join(f"(?:{pattern})" for _, pattern in spec) for spec in ENTITY_PATTERNS
    )
    + f"){ENDS}"
)


def split_mention(mention: Column) -> Column:
    """Split a mention into an array of structs with each part's ``kind`` and original text (``written``)."""

    def build_part(kind: str | None, raw_text: Column) -> Column:
        return F.struct(
            F.lit(kind).cast("string").alias("kind"), raw_text.alias("written")
        )

    def extract_parts(spec: list) -> Column:
        full_pattern = rf"\A{''.join(f'({pattern})' for _, pattern in spec)}\z"
        parts = [
            build_part(kind, F.regexp_extract(mention, full_pattern, group))
            for group, (kind, _) in enumerate(spec, 1)
        ]
        return F.when(mention.rlike(full_pattern), F.array(*parts))

    return F.coalesce(*map(extract_parts, ENTITY_PATTERNS))


def normalise_entity(kind: Column, raw_text: Column) -> Column:
    """Return an entity's canonical form: strip separators from numbers and lowercase other kinds, except secrets."""
    return (
        F.when(kind.isin(*NUMBER_KINDS), F.regexp_replace(raw_text, "[^0-9A-Z]", ""))
        .when(kind == "mac", F.translate(F.lower(raw_text), "-", ":"))
        .when(kind == "secret", raw_text)
        .otherwise(F.lower(raw_text))
    )
