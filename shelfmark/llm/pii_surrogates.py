"""Generate synthetic PII training examples from an unlabelled corpus.

Storing annotated real PII is rarely permitted, so surrogate names, usernames, ID numbers and secrets
are injected into corpus texts instead. Each appears once with a cue word or context phrase and may be
repeated without context. Only a skip edge can distinguish those repeats from the hard negatives
injected alongside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from string import Formatter, ascii_letters, ascii_uppercase, digits

from shelfmark.llm import pii_phrases
from shelfmark.llm.pii_graph import CUES
from shelfmark.llm.pii_patterns import Span
from shelfmark.llm.stop_words import STOP_WORDS

# Each entry is (introductory mention templates, repeat mention templates).
_PII_TEMPLATES = [
    (
        [
            "{Title}. {Last}",
            "{Title} {Last}",
            "{Naming} {Last}",
            "{naming} {filler} {Last}",
        ],
        ["{Last}", "{LAST}"],
    ),
    (["{Title}. {Last}", "{Title} {First} {Last}"], ["{Variant}", "{Last}"]),
    (
        [
            "{Title}. {First} {Last}",
            "{Title} {First} {Last}",
            "{Title}. {First} {Middle} {Last}",
        ],
        ["{Last}", "{First}"],
    ),
    (
        ["{naming} {filler} {First} {Last}", "{naming} {First} {Last}"],
        ["{Last}", "{First}", "{First} {Last}"],
    ),
    (
        [
            "{Naming}: {First} {Last}",
            "{Naming},\n{First} {Last}",
            "{Title}. {First}-{Middle} {Last}",
        ],
        ["{Last}"],
    ),
    (
        [
            "{Title}. {Initial}'{Last}",
            "{Naming} {First} {Initial}'{Last}",
            "{Title} {Initial}. {Last}",
        ],
        ["{Last}"],
    ),
    (
        [
            "{Title}. {Last}. {Thing}",
            "{Title} {Last}, {Thing}",
            "{Naming} {Last}\n{Thing}",
        ],
        ["{Last}", "{Thing}"],
    ),
    (
        ["{First} {Last} <{first}.{last}@example.org>", "{first}_{last}@example.org"],
        ["{First} {Last}", "{Last}"],
    ),
    (
        [
            "{login} {handle}",
            "{Login}: {handle}",
            "{login} {filler} {handle}",
            "{handle}@example.org",
        ],
        ["{handle}"],
    ),
    (
        [
            "{Login}: {nickname}",
            "@{nickname}",
            "@{handle}",
            "{Login} {filler}: {nickname}_{suffix}",
        ],
        [],
    ),
    (
        [
            "{numbering} {filler} {id}",
            "{Numbering}: {id}",
            "{numbering} {id}",
            "{numbering} {filler}. {id}",
        ],
        ["{id}"],
    ),
    (
        [
            "{Unlocking} {key}",
            "{unlocking} {filler} {key}",
            "{Unlocking}: {key}",
            "{THING}_{UNLOCKING}={key}",
        ],
        ["{key}"],
    ),
    (
        [
            "{unlocking} = '{key}'",
            '"{unlocking}": "{key}"',
            '{unlocking}="{password}"',
            "{unlocking} {lead}-{key}",
        ],
        [],
    ),
    (
        [
            "{Unlocking}: {password}",
            "{unlocking} {filler} {password}",
            "{unlocking}={password}",
        ],
        ["{password}"],
    ),
]
_HARD_NEGATIVE_TEMPLATES = [
    (
        ["{Thing}", "{Thing} {Other}", "{THING}", "{Thing}-{Other}"],
        ["{Thing}", "{Thing}s"],
    ),
    (
        ["{stop}. {Thing}", "{stop}\n{Thing}", "{stop}. {Stop}"],
        ["{Letter}", "{stop}. {Letter}", "{Letter} {Thing}"],
    ),
    (["{code}", "{thing}{small}", "{small}"], ["{code}", "{thing}{small}"]),
    (
        [
            "{naming} {thing}",
            "{login} {thing}",
            "{numbering} {thing}",
            "{title} {thing}",
        ],
        ["{thing}", "{Thing}"],
    ),
    (
        [
            "{naming}. {Thing}",
            "{login}. {Thing}",
            "{numbering}. {Thing}",
            "{naming}\n{Thing}",
        ],
        ["{thing}", "{Thing}"],
    ),
    (
        [
            "{Naming} {Stop}",
            "{naming} {stop}",
            "{numbering} {small}",
            "{title}. {Stop}",
            "{login}, {thing}",
        ],
        [],
    ),
    (["{thing}.{other}@example.org"], ["{thing}", "{other}"]),
    (
        [
            "{checksum}",
            "{thing}: {checksum}",
            '{thing} = "{checksum}"',
            '{thing} = "{Other}"',
        ],
        ["{checksum}"],
    ),
    (
        [
            "{unlocking} {thing}",
            "{Unlocking} {Thing}",
            "{unlocking}. {Thing}",
            "{unlocking} {small}",
        ],
        ["{thing}"],
    ),
    (
        [
            "{unlocking} {filler} {thing}",
            "{unlocking}: {stop}",
            "{unlocking} {stop}",
            "{unlocking}-{thing}",
        ],
        [],
    ),
]
# Person mentions without a cue word, and capitalised non-person mentions. Both are padded with stop words.
_PERSON_TEMPLATES = [
    (
        ["{to_person} {Given} {Surname}", ". {To_Person} {Given} {Surname}"],
        ["{Surname}"],
    ),
    (
        [
            ". {Given} {Surname} {does}",
            "{Given} {Surname} {does}",
            ". {Opener} {Given} {Surname} {does}",
        ],
        [],
    ),
    (
        [
            "{thing} {Given} {Surname}",
            "{thing}, {Given} {Surname},",
            "{Given} {Surname} {thing}",
        ],
        [],
    ),
    (
        [
            ". {Known} {Surname}",
            ". {Known} {Surname},",
            ". {Opener} {Known} {Surname}",
            "{Known} {Surname}.",
        ],
        [],
    ),
    (
        [
            "{to_person} {Known}",
            ". {To_Person} {Known},",
            ". {Known} {does}",
            ". {Opener} {Known} {does}",
        ],
        [],
    ),
    (
        [
            ". {Closing},\n{Given} {Surname}\n",
            ". {Closing}, {Given} {Surname}.",
            ". {Closing}, {Given}.",
        ],
        [],
    ),
    (
        [
            "{to_person} {Given} {Initial}. {Surname}",
            "{thing}: {Known} {Surname}",
            "{Known} {thing}",
        ],
        [],
    ),
]
_NON_PERSON_TEMPLATES = [
    (
        [
            "{to_thing} {Thing}",
            "{to_thing} {Thing} {is}",
            ". {Thing} {is}",
            ". {Opener} {Thing} {is}",
        ],
        ["{Thing}"],
    ),
    (
        [
            "{to_thing} {Thing} {Ending}",
            "{small} {Surname_Of_Thing} {Ending}",
            ". {Thing} {Ending} {is}",
        ],
        [],
    ),
    (
        [
            "{to_thing} {Opening} {Thing}",
            ". {Opening} {Thing} {is}",
            "{to_person} {Opening} {Ending}",
        ],
        [],
    ),
    (
        [
            "{stop} {Opening} {Thing} {Ending}",
            "{stop} {Thing} {Ending}",
            "the {Thing} {Other}",
        ],
        [],
    ),
    (
        [
            ". {Naming} {Role}",
            "{naming} {Role}",
            ". {To_Person} {Role},",
            "{to_person} {Role}",
            "{stop} {Role}",
        ],
        [],
    ),
    (
        [
            "\n{Thing} {Other} {Ending} {Opening} {Role}\n",
            ". {Thing} {Other}",
            "\n{Thing} {Thing} {Other} {Other}",
        ],
        [],
    ),
    (["{to_thing} {Thing}", "{to_thing} {Other}.", "{thing}, {Thing} {small}"], []),
    (["{thing} {Other}", "{thing} {Other}."], []),
]
_KINDS = {
    **dict.fromkeys(
        ["first", "given", "known", "initial", "middle", "last", "surname", "variant"],
        "person",
    ),
    **dict.fromkeys(["handle", "nickname", "suffix"], "handle"),
    "id": "id",
    **dict.fromkeys(["key", "lead", "password"], "secret"),
}
_PHRASES = {
    "to_person": pii_phrases.PERSON_LEFT_CONTEXTS,
    "does": pii_phrases.PERSON_RIGHT_CONTEXTS,
    "closing": pii_phrases.CLOSINGS,
    "to_thing": pii_phrases.NON_PERSON_LEFT_CONTEXTS,
    "is": pii_phrases.NON_PERSON_RIGHT_CONTEXTS,
    "opening": pii_phrases.ENTITY_PREFIX_WORDS,
    "ending": pii_phrases.ENTITY_SUFFIX_WORDS,
    "role": pii_phrases.ROLES,
}
_STOP_WORDS = sorted(STOP_WORDS)

PII_TEMPLATES_PER_TEXT = 3
HARD_NEGATIVES_PER_TEXT = 6
MAX_MENTIONS = 4


def inject_surrogates(source_text: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic mentions at random word boundaries and return the new text with its surrogate PII spans."""
    phrases = [[(word, None)] for word in re.findall(r"\S+\s*", f"{source_text} ")]
    for intro_templates, repeat_templates in [
        *rng.sample(_PII_TEMPLATES, PII_TEMPLATES_PER_TEXT),
        *rng.sample(_HARD_NEGATIVE_TEMPLATES, HARD_NEGATIVES_PER_TEXT),
        *(
            [
                [f"{{stop}} {phrase} {{plain}}" for phrase in templates]
                for templates in pair
            ]
            for pair in _PERSON_TEMPLATES + _NON_PERSON_TEMPLATES
        ),
    ]:
        values = _generate_template_values(rng)
        repeats = (
            rng.choices(repeat_templates, k=rng.randint(0, MAX_MENTIONS))
            if repeat_templates
            else []
        )
        for template in [rng.choice(intro_templates), *repeats]:
            phrases.insert(
                rng.randint(0, len(phrases)),
                list(_fill_template(f"{template} ", values)),
            )

    text, spans = "", []
    for segment, kind in (part for phrase in phrases for part in phrase):
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(segment)))
        text += segment
    return text, spans


def _fill_template(
    template: str, values: dict[str, str]
) -> Iterator[tuple[str, str | None]]:
    """Render a template as (text, PII kind) segments, applying each placeholder's casing to its value."""
    for literal, field, _, _ in Formatter().parse(template):
        yield literal, None
        if field:
            value = values[field.lower()]
            cased_value = (
                value.upper()
                if field.isupper()
                else value.capitalize() if field.istitle() else value
            )
            yield cased_value, _KINDS.get(field.lower())


def _generate_template_values(rng: Random) -> dict[str, str]:
    def generate_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(3, 4))
        )

    def generate_surname() -> str:
        return rng.choice(
            [
                generate_word(),
                generate_word() + rng.choice(pii_phrases.SURNAME_ENDINGS),
                sample_phrase(pii_phrases.SURNAMES),
            ]
        )

    def sample_phrase(phrases: list[str]) -> str:
        return rng.choice(phrases).strip()

    def generate_id() -> str:
        number = str(rng.randrange(10**8, 10**9))
        hyphenated = f"{number[:3]}-{number[3:5]}-{number[5:]}"
        return rng.choice([number, hyphenated, rng.choice(ascii_uppercase) + number])

    def generate_key() -> str:
        alphabet = digits + rng.choice(["abcdef", ascii_uppercase, ascii_letters])
        return "".join(rng.choices(alphabet, k=rng.randint(20, 64)))

    last_name = generate_word()
    given_name = sample_phrase(pii_phrases.GIVEN_NAMES)
    return {
        **{name: sample_phrase(words) for name, words in (CUES | _PHRASES).items()},
        **{
            name: generate_word()
            for name in ("first", "middle", "nickname", "thing", "other")
        },
        **{name: generate_surname() for name in ("surname", "surname_of_thing")},
        "last": last_name,
        "variant": f"{last_name}s",
        "known": given_name,
        "given": rng.choice([given_name, generate_word()]),
        "opener": rng.choice([sample_phrase(pii_phrases.OPENERS), generate_word()]),
        "handle": f"{generate_word()}{rng.randrange(100)}",
        **{name: rng.choice(ascii_uppercase) for name in ("initial", "letter")},
        "suffix": str(rng.randrange(100)),
        "id": generate_id(),
        "code": generate_id(),
        **{name: generate_key() for name in ("key", "checksum")},
        "lead": generate_word()[:3],
        "password": f"{generate_word().capitalize()}{rng.randrange(1000)}",
        "small": str(rng.randrange(3000)),
        **{name: rng.choice(_STOP_WORDS) for name in ("stop", "plain")},
    }
