"""Java regular expressions and supporting word lists for PII detection."""

from typing import NamedTuple

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Aisha Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Laura Linda Lisa Lucía Maria Marie Mary Monika Olivia Patricia Sarah Sofia
        Sophie Susan""",
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Antonio Bob Carlos Charles Daniel David François George Hans Jacques James
        Javier John José Joseph Juan Klaus Louis Michael Miguel Mohammed Omar Pablo Paul Peter Pierre Richard Robert
        Thomas William""",
    ("Cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Νικόλαος",
    ("Arabic", "female"): "خديجة زينب عائشة فاطمة مريم",
    ("Arabic", "male"): "إبراهيم أحمد خالد محمد يوسف",
}
# Titles that mark the next capitalized word as a name. Only the abbreviated ones may end in a period.
_SHORT_TITLES = "Dr|Mlle|Mme|Mr|Mrs|Ms|Prof|Sr|Sra"
_TITLES = "Frau|Herr|Madame|Miss|Monsieur|Señor|Señora"
# Self-introduction phrases. A name that follows one needs neither a title nor a listed given name.
_INTRODUCTIONS = "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут"
# Config keys whose values are secrets, and the prefixes of well-known access key formats.
_SECRET_KEYWORDS = "token|secret|password|passwd|api[_-]?key|access[_-]?key|secret[_-]?key|private[_-]?key"
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|xox[abprs]-|[sr]k_(?:live|test)_|sk-|eyJ)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"


class EntityKind(NamedTuple):
    """An entity kind's mention regex, with the non-identifying prefix (`head`) and suffix (`tail`) to preserve."""

    pattern: str
    head: str = ""
    tail: str = ""


def _given_names_pattern(*scripts: str) -> str:
    return "|".join(
        name
        for (script, _), names in GIVEN_NAMES.items()
        if script in scripts
        for name in names.split()
    )


_CASED_NAMES = _given_names_pattern("Latin", "Cyrillic", "Greek")
_ARABIC_NAMES = _given_names_pattern("Arabic")
_CAPITALIZED_WORD = (
    rf"(?:O'|Ma?c)?\p{{Lu}}\p{{Ll}}{{1,30}}+(?:-\p{{Lu}}\p{{Ll}}{{1,30}}+)?{_WORD_END}"
)
_ARABIC_WORD = rf"[\u0621-\u064a]{{2,30}}+{_WORD_END}"

# Order matters: a mention is classified as the first kind whose pattern fully matches it.
ENTITY_KINDS = {
    "email": EntityKind(
        r"[\p{L}\p{N}._%+-]{1,128}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+",
    ),
    "ipv4": EntityKind(rf"(?:{_OCTET}\.){{3}}{_OCTET}"),
    "ipv6": EntityKind(
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|[23fF]\p{{XDigit}}{{3}}:(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}}",
        head=".",
    ),
    "card": EntityKind(r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"),
    "ssn": EntityKind(r"\d{3}-\d\d-\d{4}"),
    "phone": EntityKind(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4}"
        r"|\+\d{1,3}[ .-]?\(\d{1,4}\)(?:[ .-]?\d){5,11}|\+\d(?:[ .-]?\d){8,14}",
        head=r"\+(?:[17]|\d\d)|0(?=\d[ .])",
    ),
    "iban": EntityKind(
        r"[A-Z]{2}\d\d ?[A-Z\d]{4} ?\d{4}(?: ?[A-Z\d]{4}){1,5}(?: ?\d{1,3})?"
    ),
    "given_name": EntityKind(f"{_CASED_NAMES}|{_ARABIC_NAMES}"),
    # `tail` matches gendered surname suffixes.
    "surname": EntityKind(
        f"{_CAPITALIZED_WORD}|{_ARABIC_WORD}",
        head="O'|ال",
        tail="[ое]ва?|ина?|ск(?:ий|ая)|sk[ia]|ová|ος|ου",
    ),
    "secret": EntityKind(r"(?s:.+)", head=_KEY_PREFIX),
}
NAME_KINDS = ("given_name", "surname")


def _any_of(*kinds: str) -> str:
    return f"(?:{'|'.join(ENTITY_KINDS[kind].pattern for kind in kinds)})"


_NAME_CUES = rf"(?:{_SHORT_TITLES})\.?|{_TITLES}|{_INTRODUCTIONS}|{_CASED_NAMES}"
_BEFORE_SURNAME = (
    rf"{_WORD_START}(?:{_NAME_CUES}) (?:\p{{Lu}}(?:\.|\p{{Ll}}{{1,12}}) )?"
)

# Each alternative starts with a cheap lookaround that rules out nearly every ordinary word.
_ALTERNATIVES = [
    rf"(?=[^\s@]{{1,128}}+@){_any_of('email')}",
    rf"(?=[\d(+])(?<!\d\.){_any_of('ipv4', 'card', 'ssn', 'phone')}{_WORD_END}(?!\.\d)",
    rf"(?={_HEXTET}:|[A-Z]{{2}}\d){_any_of('ipv6', 'iban')}{_WORD_END}",
    rf"(?=[\w.-]{{20}}){_KEY_PREFIX}[\w.-]{{15,4096}}\w",
    rf"""(?<=[=:"']|[=:] )(?<=(?i:{_SECRET_KEYWORDS})["']? ?[=:] ?["']?)"""
    r"""(?:(?<=["'])[^\s"']{6,4096}+|(?=\S{0,64}\d)[^\s"',;]{7,4096}[^\s"',;.])""",
    r"""(?<=["'])\p{XDigit}{32,128}+(?=["'])""",
    r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)[A-Za-z\d+/=\r\n]{16,16384}+",
    r"(?<=Bearer )(?=\S{0,64}\d)[\w.~+/-]{15,4096}\w",
    rf"(?=\p{{Lu}})(?=\p{{L}}{{2,12}}+ \p{{Lu}})(?:{_CASED_NAMES})(?= (?:\p{{Lu}}\. )?{_CAPITALIZED_WORD})",
    rf"(?=\p{{Lu}})(?<=\p{{Ll}} |\p{{Lu}}\p{{Ll}}{{0,3}}\. )(?<={_BEFORE_SURNAME})"
    rf"(?!(?:{_SHORT_TITLES}|{_TITLES}){_WORD_END}){_CAPITALIZED_WORD}",
    rf"(?=[\u0621-\u064a])(?:(?:{_ARABIC_NAMES})(?= {_ARABIC_WORD})|(?<={_WORD_START}(?:{_ARABIC_NAMES}) ){_ARABIC_WORD})",
]
MENTION_PATTERN = rf"(?<![a-z]){_WORD_START}(?:{'|'.join(_ALTERNATIVES)})"

# Matches a standalone word that may refer to a person named in full elsewhere in the same document.
NAME_CANDIDATE_PATTERN = rf"{_WORD_START}{_any_of('surname')}"
