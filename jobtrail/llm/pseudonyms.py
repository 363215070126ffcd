"""Generate keyed pseudonyms that preserve an entity's type, format, script and gender."""

import hmac
import re
import string
import unicodedata
from random import Random

from jobtrail.llm.entities import KEY_PREFIX_PATTERN, iban_remainder, luhn_remainder
from jobtrail.llm.names import SCRIPTS

# After this many collisions, treat the value space as saturated and lengthen the format by one.
ATTEMPTS_PER_SIZE = 16


def generate_pseudonym(
    key: bytes, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Generate a candidate surrogate that cannot be derived or verified without ``key``."""
    rng = Random(hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256"))
    extra_length = attempt // ATTEMPTS_PER_SIZE
    match kind:
        case "given_name" | "surname":
            return _generate_name(rng, kind, value, gender, attempt)
        case "email":
            return _generate_email(rng, key, value, extra_length)
        case "ipv4":
            return _generate_ipv4(rng, value, extra_length)
        case "ipv6":
            return _generate_ipv6(
                rng, ":".join(["ffff"] * 8) if extra_length else value
            )
        case "card":
            body = value[0] + _randomize_text(rng, value[1:-1] + "0" * extra_length)
            return f"{body}{-luhn_remainder(body + '0') % 10}"
        case "iban":
            country = value[:2]
            account = _randomize_text(rng, value[4:] + "0" * extra_length)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
            )
        case "phone" | "national_id":
            first_digit = "0" if value[0] == "0" else rng.choice("2345678")
            return first_digit + _randomize_text(rng, value[1:] + "0" * extra_length)
        case "secret":
            return _generate_secret(rng, value + "0" * extra_length)
    raise ValueError(f"no surrogates for entities of kind {kind}")


def _script_name(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _randomize_character(rng: Random, character: str) -> str:
    """Randomize a digit or letter, preserving script and case. Other characters are unchanged."""
    if character.isdecimal():
        return chr(ord(character) - int(character) + rng.randrange(10))
    if not character.isalpha():
        return character
    script_name = _script_name(character)
    category = unicodedata.category(character)
    if script := SCRIPTS.get(script_name):
        letter = rng.choice(script.consonants + 2 * script.vowels)
        return letter.upper() if character.isupper() else letter
    block = map(chr, range(ord(character) & ~0xFF, (ord(character) | 0xFF) + 1))
    same_category = (char for char in block if unicodedata.category(char) == category)
    return rng.choice(
        [char for char in same_category if _script_name(char) == script_name]
    )


def _randomize_text(rng: Random, text: str) -> str:
    return "".join(_randomize_character(rng, character) for character in text)


def _generate_name(
    rng: Random, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Try common given names first; generate a synthetic name for later attempts and surnames."""
    extra_length = attempt // ATTEMPTS_PER_SIZE
    if not (script := SCRIPTS.get(_script_name(value[0]))):
        return _randomize_text(rng, value + value[-1] * extra_length)
    if kind == "given_name" and gender and attempt < 4:
        return rng.choice(script.given_names[gender].split())
    endings = script.given_endings if kind == "given_name" else script.surname_endings
    syllables = [
        rng.choice(script.consonants) + rng.choice(script.vowels)
        for _ in range(2 + extra_length)
    ]
    return "".join(syllables) + rng.choice(endings.get(gender, endings[None]).split())


def _generate_email(rng: Random, key: bytes, value: str, extra_length: int) -> str:
    """Generate an email address. The host is seeded by key and domain to preserve shared domains."""
    local_part, _, domain = value.rpartition("@")
    host, _, tld = domain.rpartition(".")
    host = _randomize_text(
        Random(hmac.digest(key, f"domain\0{domain}".encode(), "sha256")), host
    )
    return f"{_randomize_text(rng, local_part + '0' * extra_length)}@{host}.{tld}"


def _generate_ipv4(rng: Random, value: str, fallback_level: int) -> str:
    """Generate an address with the same digits per octet, falling back to any IPv4, then IPv6."""
    if fallback_level > 1:
        return _generate_ipv6(rng, ":".join(["ffff"] * 8))
    ranges = {1: (1, 9), 2: (10, 99), 3: (100, 223)}
    limits = [
        (0, 255) if fallback_level else ranges[len(octet)] for octet in value.split(".")
    ]
    return ".".join(str(rng.randint(*limit)) for limit in limits)


def _generate_ipv6(rng: Random, value: str) -> str:
    def randomize_hextet(match: re.Match) -> str:
        return f"{rng.randrange(16 ** (len(match[0]) - 1), 16 ** len(match[0])):x}"

    return re.sub("[0-9a-f]+", randomize_hextet, value)


def _generate_secret(rng: Random, value: str) -> str:
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value):
        digits = "".join(rng.choices(string.hexdigits[:16], k=len(value)))
        return digits.upper() if value.isupper() else digits
    prefix = re.match(f"{KEY_PREFIX_PATTERN}|", value)[0]
    return prefix + _randomize_text(rng, value[len(prefix) :])
