"""Built-in recognizers, used as defaults when there is no registry table."""

from __future__ import annotations

from colsieve.detectors.recognizer import Recognizer

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HOST = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"

# Each entry is (name, entity type, score, regex, checksum type).
_GENERAL_PATTERNS = (
    ("email", "EMAIL_ADDRESS", 1.0, rf"\b[\w.%+-]{{1,64}}@{_HOST}\b", None),
    ("ip_v4", "IP_ADDRESS", 0.6, rf"\b{_OCTET}(?:\.{_OCTET}){{3}}\b", None),
    ("ip_v6", "IP_ADDRESS", 0.6, r"\b[\dA-Fa-f]{1,4}(?::[\dA-Fa-f]{1,4}){7}\b", None),
    (
        "phone_international",
        "PHONE_NUMBER",
        0.4,
        r"\+\d(?:[ ()-]{0,2}\d){7,14}\b",
        None,
    ),
    (
        "phone_national",
        "PHONE_NUMBER",
        0.4,
        r"(?:\(\d{3}\) |\b\d{3}-)\d{3}-\d{4}\b",
        None,
    ),
    ("url_scheme", "URL", 0.6, rf"\bhttps?://{_HOST}(?:/[\w/.~%-]*)?", None),
    ("url_www", "URL", 0.5, rf"\bwww\.{_HOST}(?:/[\w/.~%-]*)?", None),
    (
        "payment_card",
        "CREDIT_CARD",
        1.0,
        r"\b(?:\d{13,19}|\d{4}(?:[ -]\d{4,6}){2,3})\b",
        "luhn",
    ),
    ("date_iso", "DATE_TIME", 0.6, r"\b\d{4}-[01]\d-[0-3]\d(?!\d)", None),
    ("date_slash", "DATE_TIME", 0.6, r"\b\d\d?/\d\d?/\d{4}\b", None),
    ("coin_wallet", "CRYPTO", 0.5, r"\b[13][a-km-zA-HJ-NP-Z1-9]{26,33}\b", None),
    ("medical_licence", "MEDICAL_LICENSE", 1.0, r"\b[A-Za-z]{2}\d{7}\b", "licence"),
)
_NATIONAL_PATTERNS = (
    ("iban", "IBAN_CODE", 1.0, r"\b[A-Z]{2}\d{2}[A-Z\d]{11,30}\b", "mod97"),
    ("au_business_number", "AU_ABN", 0.1, r"\b\d{2} \d{3} \d{3} \d{3}\b", None),
    ("au_company_number", "AU_ACN", 0.1, r"\b\d{3} \d{3} \d{3}\b", None),
    ("au_medicare_number", "AU_MEDICARE", 0.1, r"\b[2-6]\d{3} \d{5} \d\b", None),
    ("au_tax_file_number", "AU_TFN", 0.1, r"\b\d{3} \d{3} \d{2,3}\b", None),
    ("sg_identity_number", "SG_NRIC_FIN", 0.5, r"\b[FGMST]\d{7}[A-Z]\b", None),
    ("uk_patient_number", "UK_NHS", 0.5, r"\b\d{3} \d{3} \d{4}\b", None),
    ("us_bank_number", "US_BANK_NUMBER", 0.05, r"\b\d{8,17}\b", None),
    ("us_driving_licence", "US_DRIVER_LICENSE", 0.3, r"\b[A-Z]\d{6,14}\b", None),
    ("us_passport", "US_PASSPORT", 0.1, r"\b[A-Z\d]\d{8}\b", None),
    ("us_social_security_number", "US_SSN", 0.5, r"\b[0-8]\d{2}-\d{2}-\d{4}\b", None),
    ("us_taxpayer_number", "US_ITIN", 0.5, r"\b9\d{2}-[5-9]\d-\d{4}\b", None),
)
_CONTEXT_WORDS = {
    "EMAIL_ADDRESS": ("email", "mail"),
    "IP_ADDRESS": ("ip", "host"),
    "PHONE_NUMBER": ("phone", "telephone", "tel", "mobile", "call"),
    "URL": ("url", "link", "website"),
    "CREDIT_CARD": ("card", "credit"),
    "DATE_TIME": ("date", "birth", "birthday"),
    "CRYPTO": ("wallet",),
}

PREDEFINED_RECOGNIZERS = tuple(
    Recognizer(*entry, context_words=_CONTEXT_WORDS.get(entry[1]), origin="predefined")
    for entry in _GENERAL_PATTERNS + _NATIONAL_PATTERNS
)

# Bank and national ID patterns produce false positives on tracking numbers and SKUs, so many teams
# disable them.
NATIONAL_RECOGNIZERS = tuple(entry[0] for entry in _NATIONAL_PATTERNS)
