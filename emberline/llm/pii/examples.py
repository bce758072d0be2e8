"""Generate synthetic training data by inserting entities and negative examples among words from the corpus."""

from collections.abc import Sequence
from itertools import islice, repeat
from random import Random

from emberline.llm.formats import fill
from emberline.llm.pii.crf import Passage
from emberline.llm.pii.patterns import Span, luhn_checksum
from emberline.llm.pii.segments import TITLES, is_entity_candidate

# Format templates for each entity type.
ENTITY_TEMPLATES = {
    "email": (
        "{user}@{word}.{tld}",
        "{user}@{word}{digit:1}.{word}.{tld}",
        "{user} at {word} dot {tld}",
        "{user} [at] {word} [dot] {tld}",
        "{user}(at){word}(dot){tld}",
        "{user} AT {word} DOT {tld}",
        "{user} at {word} dot {word} dot {tld}",
        "{user} @ {word}.{tld}",
    ),
    "ip": ("{octet}.{octet}.{octet}.{octet}", "{octet}[.]{octet}[.]{octet}[.]{octet}"),
    "card": ("{card}",),
    "phone": (
        "+1 ({digit:3}) {digit:3}-{digit:4}",
        "+{digit:2} {digit:2-3} {digit:3-4} {digit:4}",
        "+{digit:11-12}",
        "({digit:3}) {digit:3}-{digit:4}",
        "{digit:3}-{digit:3}-{digit:4}",
        "{digit:3}.{digit:3}.{digit:4}",
        "({digit:2}) {digit:5}-{digit:4}",
    ),
    "ssn": ("{digit:3}-{digit:2}-{digit:4}",),
    "person": ("{name}", "{name} {name}"),
}
# Keywords that can precede each entity type. Person names are only recognised after a keyword.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail:", "contact"),
    "ip": ("ip", "host", "from"),
    "card": ("card", "visa:"),
    "phone": ("call", "tel:", "phone"),
    "ssn": ("ssn", "SSN:"),
    "person": (*TITLES, *(f"{title}." for title in TITLES), "my name is", "name is"),
}
# Negative examples: numbers and symbols that are not PII.
NEGATIVE_TEMPLATES = (
    "{digit:1-4}",
    "{digit:1-12}",
    "{digit:20-24}",
    "{digit:1}.{digit:1-2}",
    "Version {digit:1}.{digit:1}",
    "v{digit:1}.{digit:1-2}.{digit:1-2}",
    "{octet}.{octet}.{octet}",
    "{octet}.9{digit:2}.{octet}.{octet}",
    "20{digit:2}-0{digit:1}-1{digit:1}",
    "{digit:2}/{digit:2}/{digit:4}",
    "{digit:2}.{digit:2}.{digit:4}",
    "{digit:2}:{digit:2}:{digit:2}",
    "{digit:4}-{digit:4}",
    "{digit:1-3}-{digit:1-3}",
    "({digit:3-4})",
    "${digit:1-3},{digit:3}.{digit:2}",
    "{digit:1-3} {digit:1-4} {digit:1-4}",
    "+{digit:1-3}",
    "{digit:1-2}%",
    "{not_card}",
    "{not_card}",
    "{not_card}",
    "{not_card}",
    "{word}{digit:1-4}",
    "@{word}",
    "{word} @ {digit:1-3}",
    '{word} = "{hex:16-40}"',
    "{word}={hex:8-20}",
    "{base36:20}",
    "{base62:12-30}",
    "{word}.{tld}/{digit:2-5}",
    "dot",
    "at {word} {digit:2}",
    "name",
    "the name of {name}",
    "{name} {name} {digit:1-2}",
    "{digit:1}. {name}",
)
# Hard negatives: ordinary phrases that resemble a name or a spelled-out email address.
PHRASE_TEMPLATES = (
    "{heading}",
    "{heading}",
    "{word} {heading}",
    "{word}. {heading}",
    "{word}, {heading}",
    "{word}{marks} {heading}",
    "{word} at {word}",
    "{word}. At {word}",
    "{word} at {word}. {name}",
    "{word}. {name} at {word} {word}",
    "{word}{marks} at{marks} {word}{marks}",
    "{word}.{marks} At{marks} {word}{marks}",
    "{word}{marks} at{marks} {word}.{marks} {name}",
    "{word}{marks} at.{marks} {name}",
    "{word} at. {name}",
    "{capitals} AT {capitals}. {capitals}",
    "{word} dot {word}",
)
USERNAME_TEMPLATES = ("{word}", "{word}.{word}", "{word}.{digit:2}", "{word}_{word}")
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "br", "io")
# Fallback context for a corpus with no usable words.
DEFAULT_CONTEXT_WORDS = "Please note that we wrote to them at home, and they will answer. The rest is in the report.".split()


def _generate_card_number(rng: Random, valid: bool) -> str:
    payload = fill(
        rng.choice(
            ("4{digit:14}", "4{digit:14}", "{digit:15}", "3{digit:13}", "{digit:12-18}")
        ),
        rng,
        {},
    )
    digits = payload + str(
        (-luhn_checksum(payload + "0") + (0 if valid else rng.randint(1, 9))) % 10
    )
    separator = rng.choice(("", "", " ", "-", ".")) if len(digits) == 16 else ""
    return separator.join(digits[i : i + 4] for i in range(0, len(digits), 4))


def _generate_passage(words: Sequence[str], rng: Random) -> Passage:
    generators = {
        "word": lambda: rng.choice(words).strip(".,!?").lower(),
        "name": lambda: fill(
            rng.choice(("{word}{lower:2}", "{lower:3-8}")), rng, generators
        ).capitalize(),
        "capitals": lambda: generators["word"]().upper(),
        "title_word": lambda: fill(
            rng.choice(("{name}", "{name}", "{capitals}")), rng, generators
        ),
        "heading": lambda: " ".join(
            generators["title_word"]() for _ in range(rng.randint(1, 5))
        ),
        "marks": lambda: rng.choice("#$%&*~=!-") * rng.randint(1, 3),
        "user": lambda: fill(rng.choice(USERNAME_TEMPLATES), rng, generators),
        "tld": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "octet": lambda: str(rng.randrange(256)),
        "card": lambda: _generate_card_number(rng, valid=True),
        "not_card": lambda: _generate_card_number(rng, valid=False),
    }

    def sample_context() -> str:
        offset = rng.randrange(len(words))
        return "".join(f"{word} " for word in words[offset : offset + rng.randrange(5)])

    text, spans = sample_context(), []
    if rng.random() < 0.5:
        text += (
            f"{fill(rng.choice(PHRASE_TEMPLATES), rng, generators)} {sample_context()}"
        )
    for _ in range(rng.choice((1, 1, 2))):
        if rng.random() < 0.45:
            text += fill(rng.choice(NEGATIVE_TEMPLATES), rng, generators)
        else:
            (kind,) = rng.choices(
                list(ENTITY_TEMPLATES),
                [2 + len(templates) for templates in ENTITY_TEMPLATES.values()],
            )
            text += (
                f"{rng.choice(CONTEXT_KEYWORDS[kind])} "
                if kind == "person" or rng.random() < 0.2
                else ""
            )
            start = len(text)
            text += fill(rng.choice(ENTITY_TEMPLATES[kind]), rng, generators)
            spans.append(Span(kind, start, len(text)))
        text += rng.choice((" ", " ", " ", ", ", ". ", ".\n", "! ")) + sample_context()
    return text, spans


def generate_labelled_passages(
    context_words: Sequence[Sequence[str]], count: int, seed: int = 0
) -> list[Passage]:
    """Generate ``count`` passages with their entity spans. ``context_words`` holds word sequences used as filler."""
    rng = Random(seed)
    passages = (
        _generate_passage(rng.choice(sequences), rng)
        for sequences in repeat(context_words or [DEFAULT_CONTEXT_WORDS])
    )
    # Unusual corpus words can produce an entity that is not a candidate segment. Reject those passages and resample.
    valid_passages = (
        (text, spans)
        for text, spans in passages
        if all(is_entity_candidate(text[start:end]) for _, start, end in spans)
    )
    return list(islice(valid_passages, count))
