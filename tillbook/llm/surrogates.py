"""Generate keyed, format-preserving surrogates for entities, using only Column expressions.

An entity is identified by its kind and its *core*: the lowercased letters and digits of a mention, excluding any
prefix and suffix preserved for that kind. Mentions that differ only in case or punctuation get the same surrogate.
"""

import hmac
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.columns import let
from tillbook.llm.pii_patterns import GIVEN_NAMES, ENTITY_KINDS

# A small value space can be exhausted, so a surrogate grows by one character each time it collides this many times.
ATTEMPTS_PER_LENGTH = 4


def _char_range(first: str, last: str, step: int = 1) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1, step)))


# Replacement alphabets by character class: digits, then each script's vowels and consonants. The first match is used.
# Letters of other scripts are replaced from their own aligned range of 16 code points.
_ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"[\u0621-\u064a]": "بتجحخدرزسشصطعفقكلمنهوي",
    r"\p{IsHan}": _char_range("一", "龥", 100),
    r"\p{IsHangul}": _char_range("가", "힣", 84),
}
_ALPHANUMERIC = r"[\p{L}\p{N}]"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]"


def classify_mention(mention: Column) -> Column:
    return _case_when(
        (mention.rlike(rf"\A(?:{spec.pattern})\z"), F.lit(name))
        for name, spec in ENTITY_KINDS.items()
    )


def split_mention(mention: Column, kind: Column) -> Column:
    """Split a mention into a struct of `head`, `body` and `tail`. Only the body gets a surrogate."""

    def split_parts(head, tail):
        pattern = rf"(?s)\A({head}|)(.{{2,}}?|.)({tail}|)\z"
        names = ("head", "body", "tail")
        return F.struct(
            *[
                F.regexp_extract(mention, pattern, group).alias(name)
                for group, name in enumerate(names, 1)
            ]
        )

    cases = [
        (kind == name, split_parts(spec.head, spec.tail))
        for name, spec in ENTITY_KINDS.items()
        if spec.head or spec.tail
    ]
    return _case_when(cases).otherwise(split_parts("", ""))


def normalize_body(body: Column, kind: Column) -> Column:
    return F.when(kind == "ipv4", body).otherwise(
        F.regexp_replace(F.lower(body), _NON_ALPHANUMERIC, "")
    )


def generate_surrogate(kind: Column, core: Column, key: str, attempt: Column) -> Column:
    """Generate a surrogate for `core`. Without the key, it reveals only the format of the original.

    Given names map to another name of the same script and gender via a keyed cyclic permutation. Card numbers keep
    their first digit and Luhn validity, IBANs their country code and validity, and IPv4 addresses their octet lengths.
    """
    n_extra = F.floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
    message = F.concat_ws("|", kind, core, attempt)

    def with_check_digits(scrambled):
        card = _generate_card_number(core, scrambled)
        iban = _generate_iban(core, scrambled)
        return (
            F.when(kind == "card", card).when(kind == "iban", iban).otherwise(scrambled)
        )

    def generate_from_seed(seed):
        is_hexadecimal = kind.isin("secret", "ipv6") & core.rlike(r"\A[0-9a-f]+\z")
        padded = F.concat(core, F.repeat(F.right(core, F.lit(1)), n_extra))
        return (
            F.when(kind == "given_name", _build_name_mapping(key)[core])
            .when(kind == "ipv4", _generate_ipv4(core, seed, same_lengths=n_extra == 0))
            .otherwise(
                let(
                    let(is_hexadecimal, partial(_scramble, padded, seed)),
                    with_check_digits,
                )
            )
        )

    return let(_hmac_sha256(key, message), generate_from_seed)


def restore_format(body: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the punctuation and case of `body` to a surrogate, appending any extra characters."""

    def append_char(acc, char):
        is_replaced = char.rlike(_ALPHANUMERIC)
        new_char = surrogate.substr(acc["used"] + 1, F.lit(1))
        output_char = (
            F.when(~is_replaced, char)
            .when(char != F.lower(char), F.upper(new_char))
            .otherwise(new_char)
        )
        n_used = acc["used"] + is_replaced.cast("int")
        return F.struct(
            F.concat(acc["text"], output_char).alias("text"), n_used.alias("used")
        )

    def finish(acc):
        return F.concat(acc["text"], F.substr(surrogate, acc["used"] + 1))

    formatted = F.aggregate(
        _split_chars(body),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        append_char,
        finish,
    )
    return (
        F.when(kind == "ipv4", surrogate)
        .when(kind == "given_name", F.initcap(surrogate))
        .otherwise(formatted)
    )


def _case_when(cases) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases, F)


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _hmac_sha256(key: str, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104) using a 64-byte key derived from `key`."""
    derived_key = hmac.digest(key.encode(), b"stand-ins", "sha512")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in derived_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _build_name_mapping(key: str) -> Column:
    names, replacements = [], []
    for pool in GIVEN_NAMES.values():
        cycle = sorted(
            pool.lower().split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        names += cycle
        replacements += [*cycle[1:], cycle[0]]
    return F.str_to_map(F.lit(",".join(map(":".join, zip(names, replacements)))))


def _scramble(core: Column, seed: Column, is_hexadecimal: Column) -> Column:
    def replace_char(char, index):
        cases = [
            (char.rlike(pattern), F.lit(alphabet))
            for pattern, alphabet in _ALPHABETS.items()
        ]
        alphabet = _case_when(
            [(is_hexadecimal & (char >= "a"), F.lit("abcdef")), *cases]
        ).otherwise(_code_point_neighbors(char))
        hash_value = F.xxhash64(seed, index)
        return let(
            alphabet,
            lambda chars: chars.substr(
                F.pmod(hash_value, F.length(chars)).cast("int") + 1, F.lit(1)
            ),
        )

    return F.array_join(F.transform(_split_chars(core), replace_char), "")


def _code_point_neighbors(char: Column) -> Column:
    """Return the letters and digits whose code points match that of `char` in all but the last hex digit."""
    prefix = F.regexp_replace(F.hex(char), ".$", "")
    neighbors = F.transform(
        F.sequence(F.lit(0), F.lit(15)),
        lambda i: F.unhex(F.concat(prefix, F.hex(i))).cast("string"),
    )
    return F.regexp_replace(F.lower(F.array_join(neighbors, "")), _NON_ALPHANUMERIC, "")


def _generate_ipv4(core: Column, seed: Column, same_lengths: Column) -> Column:
    def replace_octet(octet, index):
        length = F.when(same_lengths, F.length(octet)).otherwise(0)
        min_value = F.lit([0, 0, 10, 100])[length]
        n_values = F.lit([256, 10, 90, 156])[length]
        return (min_value + F.pmod(F.xxhash64(seed, index), n_values)).cast("string")

    return F.array_join(F.transform(F.split(core, r"\."), replace_octet), ".")


def _generate_card_number(core: Column, scrambled: Column) -> Column:
    payload = F.concat(
        F.left(core, F.lit(1)), scrambled.substr(F.lit(2), F.length(scrambled) - 2)
    )
    check_digit = F.pmod(
        _luhn_sum(core) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(
        _split_chars(F.reverse(digits)),
        lambda digit, index: digit.cast("int") * (1 + index % 2),
    )
    return F.aggregate(
        weighted,
        F.lit(0),
        lambda total, value: total + F.when(value > 9, value - 9).otherwise(value),
    )


def _generate_iban(core: Column, scrambled: Column) -> Column:
    country = F.left(core, F.lit(2))
    account = F.substr(scrambled, F.lit(5))
    remainder = F.aggregate(
        _split_chars(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        lambda acc, char: F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int")
        % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
