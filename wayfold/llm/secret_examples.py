"""Synthetic training data for the secret tagger.

Real credentials cannot be shared as a dataset, so random secrets and similar-looking benign strings are inserted
between lines of code and passages from the corpus being scanned. All values are synthetic and grant no access
to any system.
"""

import base64
import random
import string
import uuid
from collections.abc import Iterator

from wayfold.llm.code_examples import (
    COMMON_WORDS,
    random_code_line,
    random_string,
    random_identifier,
)
from wayfold.llm.secret_tokens import BENIGN_CUES, STRONG_CUES, WEAK_CUES

# A text represented as ordered (segment, is_secret) pairs.
LabelledParts = list[tuple[str, bool]]

_QUOTED_STATEMENT_TEMPLATES = [
    '{name} = "{value}"',
    "{name} = '{value}';",
    "self.{name} = b'{value}'",
    '"{name}": "{value}",',
    "{name}: '{value}'",
    "connect({name}='{value}')",
    'settings["{name}"] = "{value}"',
]
_STATEMENT_TEMPLATES = [
    *_QUOTED_STATEMENT_TEMPLATES,
    "{name} = {value}",
    "{name}={value}",
    "export {name}={value}",
    "{name}: {value}",
    "--{name} {value}",
    "{name} {value}",
    '"{name} {value}"',
    "/items?{name}={value}&page=2",
    "the {name} is {value}",
    "my {name} was {value}.",
    "set the {name} to {value},",
]
_ALPHANUMERIC = string.ascii_letters + string.digits


def generate_training_texts(
    passages: list[str], count: int, seed: int
) -> Iterator[LabelledParts]:
    """Yield ``count`` labelled texts, cycling through config files, prose with embedded statements, and source code.

    Passages are sampled without replacement so that a few of them cannot dominate the synthetic examples.
    """
    rng = random.Random(seed)
    unused_passages = rng.sample(passages, len(passages))
    for i in range(count):
        parts: LabelledParts = []
        is_prose, is_code = i % 3 == 1, i % 3 == 2
        for _ in range(rng.randint(1, 2 if is_prose else 8)):
            if is_prose:
                filler = " ".join(
                    rng.choices(
                        COMMON_WORDS + 2 * (STRONG_CUES + WEAK_CUES + BENIGN_CUES), k=12
                    )
                )
                parts.append(
                    (
                        (
                            unused_passages.pop()
                            if unused_passages and rng.random() < 0.8
                            else filler
                        )
                        + " ",
                        False,
                    )
                )
            if rng.random() < (0.1 if is_code else 0.35):
                parts += _random_secret_statement(
                    rng,
                    (
                        _QUOTED_STATEMENT_TEMPLATES
                        if is_code and rng.random() < 0.8
                        else _STATEMENT_TEMPLATES
                    ),
                )
            else:
                parts.append(
                    (
                        (
                            random_code_line(rng)
                            if is_code or rng.random() < 0.3
                            else _random_benign_statement(rng)
                        ),
                        False,
                    )
                )
            parts.append((rng.choice("  \n") if is_prose else "\n", False))
        yield parts


def _random_secret_statement(rng: random.Random, templates: list[str]) -> LabelledParts:
    choice = rng.random()
    if choice < 0.22:
        template = rng.choice(
            ["{value}", "{value}", '"{value}"', "{value}.", "({value})"]
        )
        value = _random_recognisable_secret(rng)
    elif choice < 0.3:
        template = rng.choice(templates).replace("{name}", random_identifier(rng))
        value = _random_recognisable_secret(rng)
    elif choice < 0.4:
        scheme, user, host, path = rng.choices(COMMON_WORDS, k=4)
        template = f"{scheme}://{user}:{{value}}@{host}.example.com/{path}"
        value = rng.choice(
            [_random_password(rng), random_string(rng, _ALPHANUMERIC, 8, 24)]
        )
    elif choice < 0.62:
        template = rng.choice(templates).replace(
            "{name}", _random_name(rng, STRONG_CUES)
        )
        value = _random_password(rng)
    else:
        template = rng.choice(templates).replace(
            "{name}", _random_name(rng, STRONG_CUES + 2 * WEAK_CUES)
        )
        single_case_token = random_string(
            rng,
            rng.choice([string.ascii_lowercase, string.ascii_uppercase])
            + string.digits,
            16,
            40,
        )
        value = rng.choice(
            [
                _random_recognisable_secret(rng),
                _random_checksum_or_key(rng),
                single_case_token,
                random_string(rng, _ALPHANUMERIC, 12, 40),
            ]
        )
    prefix, suffix = template.split("{value}")
    return [(prefix, False), (value, True), (suffix, False)]


def _random_benign_statement(rng: random.Random) -> str:
    choice = rng.random()
    word = rng.choice(COMMON_WORDS)
    if choice < 0.4:
        return (
            _random_benign_value(rng)
            if choice < 0.3
            else rng.choice(["{}", '"{}"']).format(_random_checksum_or_key(rng))
        )
    if choice < 0.6:
        name = _random_name(rng, BENIGN_CUES)
        value = rng.choice(
            [_random_checksum_or_key(rng), random_string(rng, _ALPHANUMERIC, 8, 44)]
        )
    elif choice < 0.75:
        name = _random_name(rng, STRONG_CUES + WEAK_CUES)
        value = rng.choice([word, word.title(), f"[{word.upper()}]"])
    else:
        name = _random_name(rng, COMMON_WORDS)
        value = (
            _random_benign_value(rng) if choice < 0.95 else _random_checksum_or_key(rng)
        )
    return rng.choice(_STATEMENT_TEMPLATES).format(name=name, value=value)


def _random_recognisable_secret(rng: random.Random) -> str:
    """Generate a credential that is recognisable from its format alone, without a nearby keyword."""
    prefixes = [
        random_string(rng, string.ascii_lowercase, 2, 5)
        for _ in range(rng.randint(1, 2))
    ]
    numeric_ids = [
        random_string(rng, string.digits, 6, 13)
        for _ in range(rng.choice([0, 0, 0, 1, 2]))
    ]
    api_token = rng.choice("_-").join(
        [*prefixes, *numeric_ids, random_string(rng, _ALPHANUMERIC, 22, 48)]
    )
    jwt = "eyJ" + ".".join(
        random_string(rng, _ALPHANUMERIC + "_-", 16, 60) for _ in range(3)
    )
    base64_key = rng.choice([base64.b64encode, base64.urlsafe_b64encode])(
        rng.randbytes(rng.randint(24, 48))
    ).decode()
    return rng.choice([api_token, jwt, base64_key])


def _random_checksum_or_key(rng: random.Random) -> str:
    """Generate a hex string or UUID that could be a credential or a checksum, depending on context."""
    hex_digits = random_string(rng, "0123456789abcdef", 16, 64)
    return rng.choice(
        [hex_digits, hex_digits.upper(), str(uuid.UUID(bytes=rng.randbytes(16)))]
    )


def _random_password(rng: random.Random) -> str:
    """Generate a human-style password (a pronounceable word plus digits) or a machine-style random one."""
    syllable_parts = ["bcdfghklmnprstvw", "aeiou", ["", "", "n", "r"]] * 5
    stem, symbol = "".join(map(rng.choice, syllable_parts))[
        : rng.randint(6, 10)
    ], rng.choice("!#$%&*?@_-")
    suffix = rng.choice(
        ["", "", "", symbol, symbol + random_string(rng, _ALPHANUMERIC, 1, 5)]
    )
    human_password = (
        rng.choice([stem, stem.title()])
        + random_string(rng, string.digits, 2, 4)
        + suffix
    )
    return rng.choice(
        [
            human_password,
            human_password,
            random_string(rng, _ALPHANUMERIC, 5, 10)
            + symbol
            + random_string(rng, _ALPHANUMERIC, 4, 10),
        ]
    )


def _random_benign_value(rng: random.Random) -> str:
    def random_digits(min_length: int, max_length: int) -> str:
        return random_string(rng, string.digits, min_length, max_length)

    def random_page_id() -> str:
        return rng.choice(
            [_random_checksum_or_key(rng), random_string(rng, _ALPHANUMERIC, 6, 14)]
        )

    first_word, *words = rng.choices(COMMON_WORDS, k=rng.randint(2, 6))
    base_url = (
        f"https://{first_word}{random_digits(0, 2)}.example.com/{'/'.join(words)}"
    )
    value_factories = [
        lambda: random_digits(1, 19),
        lambda: ".".join(random_digits(1, 3) for _ in range(rng.randint(2, 4))),
        lambda: f"+{random_digits(1, 2)} ({random_digits(3, 3)}) {random_digits(3, 3)}-{random_digits(4, 4)}",
        lambda: f"{random_digits(4, 4)}-{random_digits(2, 2)}-{random_digits(2, 2)}T{random_digits(2, 2)}:{random_digits(2, 2)}:{random_digits(2, 2)}Z",
        lambda: f"{rng.choice([first_word, first_word.title()])}.{random_digits(1, 3)}@{words[0]}{random_digits(0, 2)}.example.org",
        lambda: f"{rng.choice([base_url, base_url.title()])}/{random_digits(1, 6)}.html",
        lambda: base_url + rng.choice(["/", "?id=", "#"]) + random_page_id(),
        lambda: random_identifier(rng) + random_digits(0, 3),
    ]
    return rng.choice(value_factories)()


def _random_name(rng: random.Random, suffixes: list[str]) -> str:
    suffix = rng.choice(suffixes)
    return (
        random_identifier(rng, suffix)
        if rng.random() < 0.8
        else rng.choice(COMMON_WORDS) + rng.choice("-. ") + suffix
    )
