"""PII type definitions and the weak supervision labeling functions that vote on candidate spans.

Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Individual labelers can be noisy because their
accuracy is learned.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names, street suffixes, and keywords in the names of organisations and works.
GIVEN_NAMES = _any_of(
    """Ahmed Alice Ana Andrew Anna Barbara Carlos Carmen Charles Daniel David Elena Elizabeth Emily Emma Fatima Hans
    James Jane Jean Jennifer Jessica John Jose Joseph Juan Julia Klaus Laura Linda Lucia Luis Maria Marie Mary
    Matthew Michael Mohammed Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan Thomas William"""
)
STREET_WORDS = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
ORGANIZATION_WORDS = _any_of(
    "Airport Bank Company Foundation Hotel Inc Institute License Ltd Museum Prize University"
)
TITLES = _any_of("Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Sr Sra")
CARD_CUES = "amex card carte credit debit karte mastercard tarjeta visa"
PHONE_CUES = "call fax mobile phone tel telefon telephone"

# Credentials with a documented format: cloud, code hosting, API and chat keys, JWTs and private keys.
CREDENTIAL_PATTERNS = (
    r"AKIA[0-9A-Z]{16}",
    r"gh[oprsu]_[A-Za-z0-9]{36,}+",
    r"sk-(?<![\w-]sk-)[\w-]{20,}+",
    r"xox[abp]-[A-Za-z0-9-]{10,}+",
    r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]++\.[\w-]++",
    r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,12}PRIVATE KEY-----",
)
CREDENTIAL_PREFIXES = r"(?:AKIA|gh[oprsu]_|sk-|xox[abp]-|eyJ|-----BEGIN)"
# Generic secrets: any value assigned to a sensitive key name in code, config or JSON.
SECRET_KEY_PATTERN = r"(?i:api[_-]?key|passw(?:or)?d|secret|token)[\"']? ?[=:] ?"
ASSIGNED_SECRET = (
    SECRET_KEY_PATTERN
    + r"(?:\"[^\s\"]{6,}+\"|'[^\s']{6,}+'|[\w+/-]{6,}+(?:\.[\w+/-]{6,}+)*+)"
)
# Require quotes or a digit; otherwise the value could be a variable name or ordinary prose.
ASSIGNED_LITERAL = rf"^{SECRET_KEY_PATTERN}(?:[\"']|[^0-9]*+[0-9])"


class PiiKind(NamedTuple):
    """The regex that extracts candidates of one PII type, and the patterns its labelers apply to them.

    ``typical`` matches the usual format, ``listed`` a gazetteer of real values, and ``unreal`` placeholders
    and known false positives. ``cues`` holds context keywords that precede a value.
    """

    pattern: str
    typical: str
    listed: str
    unreal: str
    cues: str


# The first four are the base types. Possessive quantifiers and lookbehinds keep matching linear and avoid
# stack overflows on long inputs, while returning the same matches as a plain leftmost search.
PII_KINDS = {
    "email": PiiKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        typical=r"\.[A-Za-z]{2,}$",
        listed=r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)$",
        unreal=r"(?i)^no-?reply@|\.(?:gif|jpg|png)$",
        cues="contact correo courriel e-mail email mail write",
    ),
    "ip": PiiKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        typical=r"^(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$",
        listed=r"^(?:10|172\.16|192\.168)\.",
        unreal=r"^(?:0|127|255)\.|[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]",
        cues="address client host ip login server",
    ),
    "card": PiiKind(
        r"[0-9](?:[ -]?[0-9])++",
        typical=r"^(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$",
        listed=r"^(?:3[47]|4|5[1-5]|6011|65)(?:[ -]?[0-9]){12,15}$",
        unreal=r"^97[89](?:-?[0-9]){10}$|^(?:(?:19|20)[0-9]{2}[ -]?)++$",
        cues=CARD_CUES,
    ),
    "phone": PiiKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        typical=r"^\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]){5,10}$",
        listed=r"^\+(?:1|33|34|44|49)[ (.-]",
        unreal=r"^\+[0-9]++\.[0-9]++$",
        cues=PHONE_CUES,
    ),
    # A card number adjacent to other digits, which the base pattern would merge into a single match.
    "card_like": PiiKind(
        r"[0-9](?<![0-9]{2})[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        typical=r"^[0-9-]++$",
        listed=r"^(?:4|5[1-5]|6011|65)",
        unreal=r"^(?:(?:19|20)[0-9]{2}[ -]?)++$",
        cues=CARD_CUES,
    ),
    "local_phone": PiiKind(
        r"(?:\([0-9]{3}\) ?|[0-9](?<![0-9]{2})[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        typical=r"^\(|^[0-9]{3}([.-])[0-9]{3}\1",
        listed=r"^\(?(?:202|212|213|305|312|415|617|713)",
        unreal=r"^\(?8(?:00|33|44|55|66|77|88)",
        cues=PHONE_CUES,
    ),
    "national_id": PiiKind(
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        typical=r"^[0-8]",
        listed=r"^[0-6]",
        unreal=r"^(?:000|666|9)|-00-|0000$",
        cues="security ssn taxpayer",
    ),
    "iban": PiiKind(
        r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        typical=r"^....(?: ....){3}",
        listed=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        unreal=r"^..00",
        cues="account bank compte cuenta iban konto",
    ),
    "secret": PiiKind(
        "|".join([*CREDENTIAL_PATTERNS, ASSIGNED_SECRET]),
        typical=r"^AKIA|[0-9][A-Za-z]|[A-Za-z][0-9]",
        listed=rf"(?:^|[=:] ?[\"']?){CREDENTIAL_PREFIXES}",
        unreal=r"(?i)^(?!AKIA|-----).*(?:changeme|example|placeholder|xxxx|your)",
        cues="access auth credentials export key login",
    ),
    "address": PiiKind(
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}+(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {STREET_WORDS}\b",
        typical=r"^[1-9].* \p{L}{4,}$",
        listed=r" (?:Church|High|Main|Market|Oak|Park|Station) ",
        unreal=r"^(?:19|20)[0-9]{2} ",
        cues="address deliver lives living ship",
    ),
    "name": PiiKind(
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{TITLES}\.?|{GIVEN_NAMES})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        typical=rf"^{TITLES}\.? ",
        listed=rf"\b{GIVEN_NAMES} ",
        unreal=rf" (?:{ORGANIZATION_WORDS}|{STREET_WORDS})\b",
        cues="author called contact dear name named patient regards signed sincerely",
    ),
}
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS_WITHOUT_DIGITS = ("email", "secret", "name")
# Context keywords that indicate a non-personal number or identifier.
NEGATIVE_CUES = (
    "build commit doi invoice isbn order release serial sku tracking version"
)

POSITIVE_LABELERS = ("valid", "typical", "listed", "announced", "named")
NEGATIVE_LABELERS = ("monotonous", "unreal", "counter_cue", "embedded")
LABELERS = (*POSITIVE_LABELERS, *NEGATIVE_LABELERS)
# An unopposed vote from one of these labelers is sufficient, regardless of the rest of the corpus.
TRUSTED_LABELERS = ("named",)
SPAN_FEATURES = ("few_digits", "many_digits", "separated", "after_colon")


class Candidate(NamedTuple):
    """A regex match for one PII type, with its left and right context."""

    kind: str
    value: Column
    before: Column
    after: Column

    @property
    def digits(self) -> Column:
        return F.regexp_replace(self.value, "[^0-9]", "")

    def is_base(self) -> Column:
        """Return whether the candidate has a base type and passes that type's validation."""
        match self.kind:
            case "ip":
                return self.value.rlike(
                    r"^(?:(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$"
                )
            case "card":
                return F.when(
                    F.length(self.digits).between(14, 19), _passes_luhn(self.value)
                ).otherwise(False)
            case "phone":
                return F.length(self.digits).between(10, 15)
        return F.lit(self.kind == "email")

    def votes(self) -> Column:
        """Return the votes of the ``LABELERS``: four regex-based, two gazetteer-based and three context-based."""
        kind = PII_KINDS[self.kind]
        conditions = {
            "valid": self.is_base(),
            "typical": self.value.rlike(kind.typical),
            "named": self.value.rlike(ASSIGNED_LITERAL)
            & ~self.value.rlike(kind.unreal),
            "monotonous": self.digits.rlike(r"^(.)\1{6,}+$|^0?123456789"),
            "listed": self.value.rlike(kind.listed),
            "unreal": self.value.rlike(kind.unreal),
            "announced": self._follows(kind.cues),
            "counter_cue": self._follows(NEGATIVE_CUES),
            "embedded": self.before.rlike(r"(?:[\p{L}0-9_]|[0-9][.,])\z")
            | self.after.rlike(r"^(?:[\p{L}0-9_]|[.,][0-9])"),
        }
        return F.array(
            *(
                conditions[name].cast("int") * (1 if name in POSITIVE_LABELERS else -1)
                for name in LABELERS
            )
        )

    def traits(self) -> Column:
        """Return the ``SPAN_FEATURES``, which let the final classifier score spans where the labelers abstain."""
        features = {
            "few_digits": F.length(self.digits).between(1, 6),
            "many_digits": F.length(self.digits) > 19,
            "separated": self.value.rlike("[ -]"),
            "after_colon": self.before.rlike(r": ?\z"),
        }
        return F.array(*(features[name].cast("int") for name in SPAN_FEATURES))

    def _follows(self, keywords: str) -> Column:
        return self.before.rlike(
            rf"(?i)\b{_any_of(keywords)}\b(?:\W++\w++){{0,2}}\W*+$"
        )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
