"""Generate credential-free source code as hard negatives for the secret tagger.

Code often contains strings that resemble secrets, such as long mixed-case identifiers, hexadecimal constants, escape
sequences and divider lines. It also frequently assigns to variables named ``token``, ``key`` and ``password``.
"""

import random
import string
from collections.abc import Callable

from wayfold.llm.secret_tokens import STRONG_CUES, WEAK_CUES

# Common words in source code and configuration files.
COMMON_WORDS = (
    "access account admin api application args attribute authentication buffer cache class client compile "
    "configuration context count data database decode default encoding error expired false file flags format get "
    "handler header host index init internationalization invalid item length lock match missing mode name next none "
    "object offset options parser path port private queue read region request required result self server service "
    "session set size socket stream string sync system text thread timeout true type user value with wrapper write"
).split()
# Technical abbreviations, many containing digits.
_ABBREVIATIONS = (
    "aes256 amd64 ascii b64 base64 bz2 cp1252 crc32 ctx float64 fmt html http2 https i18n ieee754 int32 ipv4 ipv6 "
    "iso8859 json k8s log10 md5 oauth2 pkcs12 ptr py3k rfc2822 s3 sha512 sql ssl tcp tlsv1 uint8 url utf16le utf8 "
    "v2 win32 x509 x86 xml"
).split()
_LINE_TEMPLATES = [
    "{name} = {value}",
    "{name} = {value};",
    "self.{name} = {value}",
    "const {name} = {value} {operator} {other};",
    '"{name}": {value},',
    "{name}: {value}",
    "{name}={value}",
    "{word}({name}={value}, {word}={other})",
    "def {name}({word}, {name}={value}):",
    "if {name} {operator} {value}:",
    "return {value}{operator}{other}",
    "#define {name} {value}",
    "from {word}.{name} import {word}",
    "@{name}",
    "# {ruler} {name} {ruler}",
    "{ruler}",
    "# The {name} is {value}, see {other}.",
    ":param {name}: {word} {value}",
]


def random_code_line(rng: random.Random) -> str:
    """Generate a line of code in no particular language. About a third use a credential-like variable name."""
    return rng.choice(_LINE_TEMPLATES).format(
        name=random_identifier(
            rng,
            rng.choice(STRONG_CUES + 2 * WEAK_CUES) if rng.random() < 0.33 else None,
        ),
        word=random_identifier(rng),
        value=_random_expression(rng),
        other=_random_expression(rng),
        operator=rng.choice("== != <= + - * / % & | << -> => := **".split()),
        ruler=rng.choice([*"-=*#~_./+", "+--", "-=", "-*-"]) * rng.randint(3, 40),
    )


def random_identifier(rng: random.Random, suffix: str | None = None) -> str:
    """Generate an identifier in a common naming convention, such as snake_case or camelCase."""
    parts = [
        _random_name_part(rng)
        for _ in range(rng.choice([0, 0, 1, 2] if suffix else [1, 1, 2, 2, 3, 4, 6]))
    ]
    parts += [suffix] if suffix else []
    uppercase_parts = _ABBREVIATIONS if rng.random() < 0.5 else []
    pascal_case = "".join(
        part.upper() if part in uppercase_parts else part.title() for part in parts
    )
    styles = ["_".join(parts)] * 3 + [
        "_".join(parts).upper(),
        pascal_case,
        pascal_case[0].lower() + pascal_case[1:],
    ]
    if not suffix:
        styles += [
            "".join(parts),
            "".join(parts).upper(),
            "-".join(parts),
            f"{parts[0].upper()}_{pascal_case}",
        ]
    return rng.choice(["{}"] * 8 + ["_{}", "{}" if suffix else "__{}__"]).format(
        rng.choice(styles)
    )


def random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_name_part(rng: random.Random) -> str:
    word = rng.choice(COMMON_WORDS)
    choice = rng.random()
    if choice < 0.1:
        return (
            word[0]
            + "".join(letter for letter in word[1:] if letter not in "aeiou")[:3]
        )
    return (
        rng.choice(_ABBREVIATIONS)
        if choice < 0.25
        else word + str(rng.randint(0, 3)) * (choice < 0.28)
    )


def _random_expression(rng: random.Random) -> str:
    choice = rng.random()
    if choice < 0.3:
        return rng.choice(['"{}"', "'{}'", "b'{}'", "r'{}'", "`{}`"]).format(
            _random_string_content(rng)
        )
    if choice < 0.42:
        return _random_number(rng)
    dotted_name = ".".join(
        random_identifier(rng) for _ in range(rng.choice([1, 1, 2, 3]))
    )
    if choice < 0.75:
        return dotted_name
    return rng.choice(["{}()", "{}({})", "{}[{}]", "{}({})"]).format(
        dotted_name, _random_expression(rng)
    )


def _random_number(rng: random.Random) -> str:
    digits = random_string(rng, string.digits, 1, 20)
    hex_digits = random_string(rng, rng.choice(["0123456789abcdef", "0f8"]), 2, 16)
    decimals = [
        digits,
        f"{digits[0]}.{digits}",
        f"-{digits[0]}.{digits}e{rng.randint(-308, 308):+}",
        f"{digits}ULL",
    ]
    return rng.choice(
        [
            *decimals,
            f"0x{hex_digits}",
            f"0x{hex_digits.upper()}",
            f"0x{hex_digits}L",
            f"0o{digits}",
        ]
    )


def _random_string_content(rng: random.Random) -> str:
    name = random_identifier(rng)
    cue = rng.choice(STRONG_CUES + WEAK_CUES)

    def join_parts(make_part: Callable[[], str], separator: str = "") -> str:
        return separator.join(make_part() for _ in range(rng.randint(2, 6)))

    def random_path() -> str:
        return join_parts(lambda: random_identifier(rng), "/")

    alphabets = [
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "abcdef",
        "ABCDEF",
        "234567",
        "+/",
        "_",
    ]
    placeholders = [
        "${%s}",
        "<your-%s>",
        "{{ %s }}",
        "%%(%s)s",
        "your_%s_here",
        "[%s]",
        "$%s",
        "%s",
        "my-%s",
    ]
    patterns = [
        "[A-Za-z0-9_]+",
        r"\d{2}",
        f"(?P<{name}>.*?)",
        "[^a-fA-F0-9+/=-]",
        "^",
        "|",
    ]
    generators = [
        lambda: name,
        lambda: name,
        lambda: join_parts(lambda: rng.choice(COMMON_WORDS), " ")
        + rng.choice(["", ": %s", " {!r}", "."]),
        lambda: rng.choice(placeholders) % rng.choice([cue, cue.upper(), name]),
        lambda: rng.choice("x*X0.") * rng.randint(4, 32),
        lambda: "".join(rng.sample(alphabets, rng.randint(1, 4))),
        lambda: join_parts(
            lambda: rng.choice(["\\x", "\\u", "\\U0001", "%", "&#x"])
            + random_string(rng, string.hexdigits, 2, 4)
        ),
        lambda: join_parts(lambda: rng.choice(patterns)),
        lambda: join_parts(
            lambda: rng.choice(["%", "%02", "%.3"]) + rng.choice("YmdHMSsfx"),
            rng.choice(["", "-", ":"]),
        ),
        lambda: random_path() + rng.choice(["", ".py", ".tar.gz", ".so.1"]),
        lambda: f"https://{_random_name_part(rng)}.example.org/{random_path()}#{name}-{rng.randint(1, 9999)}",
        lambda: join_parts(
            lambda: rng.choice(_ABBREVIATIONS), rng.choice("-_+")
        ).upper(),
        lambda: f"{name}-{join_parts(lambda: str(rng.randint(0, 20)), '.')}{rng.choice(['rc1', '.dev0', '-x86_64'])}",
    ]
    return rng.choice(generators)()
