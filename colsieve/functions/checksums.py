"""Checksum validators that filter out false-positive identifiers, as Spark SQL expressions."""

from __future__ import annotations


def passes_checksum(check_kind: str | None, match: str) -> str:
    """Build a SQL predicate that validates ``match`` with the named checksum.

    The predicate is always true if ``check_kind`` is ``None`` and always false if it is unknown.
    """
    if check_kind is None:
        return "true"
    validator = _CHECKSUM_VALIDATORS.get(check_kind)
    return validator(match) if validator else "false"


def _extract_digits(match: str) -> str:
    return f"regexp_replace({match}, '[^0-9]+', '')"


def _check_luhn(match: str) -> str:
    """Validate a payment card number with the Luhn algorithm."""
    return f"luhn_check({_extract_digits(match)})"


def _check_licence(match: str) -> str:
    """Validate a prescriber licence number.

    The last seven digits, abcdefg, must satisfy (a + c + e + 2(b + d + f)) mod 10 = g.
    """
    a, b, c, d, e, f, g = (
        f"(ascii(substr(_digits, {pos}, 1)) - 48)" for pos in range(-7, 0)
    )
    is_valid = f"({a} + {c} + {e} + 2 * ({b} + {d} + {f})) % 10 = {g}"
    return f"exists(array({_extract_digits(match)}), _digits -> length(_digits) >= 7 AND {is_valid})"


def _check_mod97(match: str) -> str:
    """Validate a bank account number (IBAN) with the mod-97 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the number mod 97
    must be 1.
    """
    rotated = f"split(concat(substr({match}, 5), left({match}, 4)), '')"
    next_acc = "IF(_char <= '9', _rest * 10 + ascii(_char) - 48, _rest * 100 + ascii(_char) - 55)"
    remainder = f"aggregate({rotated}, 0, (_rest, _char) -> {next_acc} % 97)"
    return (
        f"(length({match}) >= 4 AND NOT {match} RLIKE '[^0-9A-Z]' AND {remainder} = 1)"
    )


_CHECKSUM_VALIDATORS = {
    "luhn": _check_luhn,
    "licence": _check_licence,
    "mod97": _check_mod97,
}
