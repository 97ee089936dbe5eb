"""Synthetic labelled notes for training the PII tagger when no labelled data is available.

All names, secrets and numbers are generated from random syllables and digits, so the model learns
context cues, token shapes and consistency across mentions instead of memorizing names.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession

from hangarcast.runtime import create_literal_table

DEFAULT_NOTE_COUNT = 2000
SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"

# Context cues that precede an entity, in English, German, French and Spanish.
NAME_CUES = (
    "Mr. ",
    "Mr ",
    "Mrs. ",
    "Mrs ",
    "Ms. ",
    "Ms ",
    "Dr. ",
    "Dr ",
    "Prof. ",
    "Dear ",
    "my name is ",
    "Name: ",
    "Author: ",
    "Patient: ",
    "Contact: ",
    "please contact ",
    "written by ",
    "signed by ",
    "Regards, ",
    "Sincerely,\n",
    "Herr ",
    "Frau ",
    "mein Name ist ",
    "Monsieur ",
    "Madame ",
    "Mme ",
    "je m'appelle ",
    "Señor ",
    "Señora ",
    "Sra. ",
    "me llamo ",
)
SECRET_CUES = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "Passwort",
)
NUMBER_CUES = (
    "SSN ",
    "SSN: ",
    "passport ",
    "passport number ",
    "account number ",
    "account number: ",
    "IBAN ",
    "IBAN: ",
    "phone: ",
    "Tel. ",
    "Tel: ",
    "mobile: ",
    "call me at ",
    "DNI ",
)
# Non-PII text that resembles a cue or an entity.
HARD_NEGATIVES = (
    "Dear Customer",
    "Dear Sir",
    "Dear Team",
    "Contact Us",
    "please contact Support",
    "Version 2.0",
    "a token of thanks",
    "reset your password now",
    "the secret of it",
    "Note: see below",
    "size = 10",
    'mode = "fast"',
    "Status: Open",
    "in New Town",
    "well-known",
    "CC BY-SA 4.0",
)
# Words that end a cue but do not indicate PII on their own.
WEAK_CUES = ("is", "ist", "by", "at", "number")
FUNCTION_WORDS = (
    "the of and to a in is that for it as was with by on at from me my der die und ist von zu mit "
    "le la de et les est par el que y los por"
).split()

Part = tuple[str, str | None]


def generate_example_notes(
    spark: SparkSession, count: int = DEFAULT_NOTE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` training rows for ``personal_data.fit_pii_tagger``."""
    random = Random(seed)
    return create_literal_table(
        spark, [_join_parts(_generate_note(random)) for _ in range(count)], SCHEMA
    )


def random_pseudoword(random: Random) -> str:
    """Return a random pronounceable pseudoword."""
    syllables = range(random.randint(2, 4))
    return "".join(
        random.choice("bdfgklmnprstvz") + random.choice("aeiou") for _ in syllables
    )


def _generate_note(random: Random) -> Iterator[Part]:
    non_pii_nouns = [random_pseudoword(random).title() for _ in range(2)]
    phrases = [
        [(_random_non_pii(random, non_pii_nouns), None)]
        for _ in range(random.randint(2, 5))
    ]
    if generate_mentions := random.choice(
        [
            _generate_name_mentions,
            _generate_name_mentions,
            _generate_name_mentions,
            _generate_secret_mentions,
            _generate_number_mentions,
            None,
        ]
    ):
        phrases += generate_mentions(random)
    random.shuffle(phrases)
    for phrase in phrases:
        yield "".join(
            f"{word} " for word in _random_filler_words(random)
        ).capitalize(), None
        yield from phrase
        yield "".join(f" {word}" for word in _random_filler_words(random)), None
        yield random.choice([". ", ". ", ".\n", "\n", ", ", "! "]), None


def _generate_name_mentions(random: Random) -> list[list[Part]]:
    given_name, surname, second_surname = (
        random_pseudoword(random).title() for _ in range(3)
    )
    full_name = random.choice(
        [
            surname,
            f"{given_name} {surname}",
            f"{given_name} {surname}",
            f"{surname}-{second_surname}",
        ]
    )
    variants = [full_name, *full_name.split(), *[f"{surname}s"] * (len(surname) > 5)]
    mentions = random.choices(variants, k=random.choice([0, 0, 1, 1, 2, 3, 8]))
    cued_mention = [(random.choice(NAME_CUES), None), (full_name, "name")]
    return [cued_mention, *([(mention, "name")] for mention in mentions)]


def _generate_secret_mentions(random: Random) -> list[list[Part]]:
    code = _random_code(random)
    word = random_pseudoword(random)
    value = random.choice(
        [code, code, f"{word[:2]}-{code}", f"{word}{_random_digits(random, 2)}", word]
    )
    quote = random.choice(['"', "'", ""])
    separator = random.choice([" = ", "=", ": "])
    cued_mention = [
        (random.choice(SECRET_CUES) + separator + quote, None),
        (value, "secret"),
        (quote, None),
    ]
    return [
        cued_mention,
        *[[(value, "secret")]] * (value != word and random.random() < 0.4),
    ]


def _generate_number_mentions(random: Random) -> list[list[Part]]:
    value = _random_digit_groups(random)
    cued_mention = [(random.choice(NUMBER_CUES), None), (value, "number")]
    return [cued_mention, *[[(value, "number")]] * (random.random() < 0.3)]


def _random_non_pii(random: Random, nouns: list[str]) -> str:
    words = _random_filler_words(random) + _random_filler_words(random)
    noun = random.choice(nouns)
    separator = random.choice([" ", " ", " | ", "!! ", "### "])
    upper_case = separator.join(words).upper()
    title_case = " ".join(words).title()
    repeated = " ".join([noun] * random.randint(2, 6))
    cued_value = random.choice([noun, " ".join(nouns), _random_digit_groups(random)])
    weak_cue_phrase = f"{random.choice(WEAK_CUES)} {cued_value}"
    plain_phrases = [
        noun,
        weak_cue_phrase,
        " ".join(nouns),
        *random.sample(HARD_NEGATIVES, 2),
    ]
    return random.choice(
        [
            *plain_phrases,
            upper_case,
            title_case,
            repeated,
            _random_digit_groups(random),
            _random_code(random),
        ]
    )


def _random_filler_words(random: Random) -> list[str]:
    words = random.choices(FUNCTION_WORDS, k=random.randint(0, 4))
    return [random.choice([word, random_pseudoword(random)]) for word in words]


def _random_code(random: Random) -> str:
    alphabet = random.choice(
        [string.hexdigits[:16], string.ascii_letters + string.digits]
    )
    return "".join(
        random.choices(alphabet, k=random.choice([9, 15, 31, 39]))
    ) + _random_digits(random, 1)


def _random_digit_groups(random: Random) -> str:
    group_sizes = random.choice(
        [(9,), (10,), (16,), (8,), (3, 2, 4), (3, 3, 4), (4, 6)]
    )
    prefix = random.choice(["", "", "", "X", "DE"]) * (len(group_sizes) == 1)
    return prefix + random.choice("-- ").join(
        _random_digits(random, size) for size in group_sizes
    )


def _random_digits(random: Random, count: int) -> str:
    return "".join(random.choices(string.digits, k=count))


def _join_parts(parts: Iterator[Part]) -> tuple[str, list[dict]]:
    text, spans = "", []
    for part, kind in parts:
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(part)}
            )
        text += part
    return text, spans
