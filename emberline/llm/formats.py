"""Generate random strings from templates, as positive examples and hard negatives for training the detectors."""

import re
import string
from collections.abc import Callable, Mapping
from random import Random

ALPHABETS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_uppercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "keyboard": string.ascii_letters + string.digits + "!#$%*_-",
}

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+)(?:-(\d+))?)?\}")


def fill(
    template: str, rng: Random, generators: Mapping[str, Callable[[], str]]
) -> str:
    """Render a template: ``{hex:8}`` and ``{hex:8-12}`` sample from an alphabet, and ``{name}`` calls a generator."""

    def render_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if min_length is None:
            return generators[name]()
        return "".join(
            rng.choices(
                ALPHABETS[name],
                k=rng.randint(int(min_length), int(max_length or min_length)),
            )
        )

    return _PLACEHOLDER_PATTERN.sub(render_placeholder, template)
