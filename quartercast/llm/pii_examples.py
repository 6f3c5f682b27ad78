"""Synthetic training sentences for the PII tagger, for use until real labelled data is available.

Every value is generated from a template, so none is real PII. The tagger sees only word shapes and
cue words, so random letters are enough for the surrounding text.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from quartercast.llm.frames import create_arrow_dataframe
from quartercast.llm.pii_patterns import Span
from quartercast.llm.word_shapes import CUE_WORDS

# Templates by kind. « and » delimit the span. # is a digit, {w} and {W} are lower-case and
# capitalised words, {hN}, {uN} and {aN} are N hex, upper-case or mixed-case alphanumerics, {n} is a
# number of up to three digits, and any other name in braces is a class of cue words.
_PII_TEMPLATES = {
    "email": [
        "«{w}@{w}.{w}»",
        "«{w}.##@{w}#.{w}.{w}»",
        "<«{W}.{W}@{w}.{w}»>",
        "«{w} [at] {w} [dot] {w}»",
        "«{w}.{w} (at) {w} (dot) {w}»",
        "«{w}[at]{w}.{w}»",
        "«{w} at {w} dot {w}»",
    ],
    "ip": ["«{n}.{n}.{n}.{n}»", "«{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}»"],
    "card": [
        "«################»",
        "«###############»",
        "«#### #### #### ####»",
        "«####-####-####-####»",
    ],
    "phone": [
        "«+# (###) ###-####»",
        "«+## ## #### ####»",
        "«+#-###-###-####»",
        "«+###########»",
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "{phone}: «### ### ####»",
        "{phone} «#### #######»",
        "{phone}: «##########»",
        "{phone} «###/#######»",
        "{phone} «### #### ####»",
        "{phone} {w} on «### #### ####»",
        "{phone} {w} at «### ### ####»",
    ],
    "name": [
        "{title} «{W}»",
        "{title}. «{W}»",
        "{title} «{W} {W}»",
        "{title}. «{W} {W}»",
        "name is «{W}»",
        "name is «{W} {W}»",
        "{addressing} «{W} {W}»",
        "{naming}: «{W} {W}»",
        "{naming}, «{W} {W}»",
    ],
    "address": ["«{n} {W} {street}»", "«#### {W} {street}»", "«{n} {W} {W} {street}»"],
    "national_id": [
        "«###-##-####»",
        "{national}: «###-##-####»",
        "{national} «#########»",
    ],
    "account": [
        "«DE####################»",
        "«GB##BANK##############»",
        "«DE## #### #### #### #### ##»",
        "{account}: «GB## BANK #### #### #### ##»",
        "{account} {w}: «##########»",
    ],
    "secret": [
        "{secret}=«{h18}»",
        '{secret} = "«{h40}»"',
        "{secret}: «{a12}»",
        "{secret} is «{a12}»",
        "{secret} «{a32}»",
        "{secret}=«{w}_{w}_{a24}»",
        "{secret}: «{w}-{a32}»",
        "{secret}: «{w}##»",
        "{secret}=«{W}####»",
        "«KEY{u17}»",
    ],
    "birth_date": [
        "{birth}: «####-##-##»",
        "{birth}: «##/##/####»",
        "{birth} «##.##.####»",
        "{birth} on «##/##/####»",
        "{birth} on «## {W} ####»",
    ],
}

# Templates for values that resemble PII but aren't.
_HARD_NEGATIVES = [
    "{n}",
    "####",
    "#####",
    "(####)",
    "[{n}]",
    "#.#",
    "#.##.#",
    "#,###",
    "${n}.##",
    "+{n}%",
    "{n} + {n} = {n}",
    "####-####",
    "####-##-##",
    "##/##/####",
    "on ##/##/####",
    "on ## {W} ####",
    "{W}: ####-##-##",
    "##:##",
    "{n} {W} ####",
    "{n} {W} {W}",
    "{n} {n} {n} {n}",
    "{W} {W} {W} {W}",
    "{w}.{w}",
    "https://{w}.{w}/{w}",
    "{w}={n}",
    '{w} = "{w}"',
    "{w}#",
    "{h8}",
    "{h40}",
    "AB CD-EF #.#",
    "{impersonal} ##########",
    "{impersonal} {u10}",
    "{impersonal}: {h32}",
    "{impersonal} ###-#-##-######-#",
    "{secret} is {w}",
    "{W} {street}",
    "at {w}.{w}",
]

_ALPHABETS = {
    "h": "0123456789abcdef",
    "u": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
}


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        name = match[1]
        if name is None:
            return rng.choice(string.digits)
        if name in CUE_WORDS:
            return rng.choice([str.lower, str.title])(
                rng.choice(CUE_WORDS[name].split())
            )
        if name == "n":
            return str(rng.randrange(rng.choice([10, 100, 256])))
        if name in "wW":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
            return word.title() if name == "W" else word
        return "".join(rng.choices(_ALPHABETS[name[0]], k=int(name[1:]) - 1)) + "7"

    return re.sub(r"#|\{(\w+)\}", fill_placeholder, template)


def _append_filler_words(text: str, rng: Random) -> str:
    """Append random words, with capitals, punctuation and occasional cue words to mimic prose."""
    words = []
    for _ in range(rng.choice([0, 1, 2, 3, 5])):
        cue = "{" + rng.choice([*CUE_WORDS, "at", "at", "copula"]) + "}"
        template = rng.choices(
            ["{w}", "{W}", "WORD", "A", "{w}-{w}", cue], [24, 6, 1, 1, 1, 4]
        )[0]
        punctuation = rng.choices(
            ["", ".", ",", ":", "!!", " |", "%%%"], [30, 4, 3, 1, 1, 1, 1]
        )[0]
        words.append(f"{_fill_template(template, rng)}{punctuation} ")
    if words and text.rstrip()[-1:].isalpha():
        # A capitalised word directly after a name would look like part of that name.
        words[0] = words[0].lower()
    return "".join([text, *words])


def generate_example_sentences(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate sentences that mix filler, PII and hard negatives, each with its labelled spans."""
    rng, sentences = Random(seed), []
    templates = [
        (kind, template)
        for kind, variants in _PII_TEMPLATES.items()
        for template in variants
    ]
    templates += [("", template) for template in _HARD_NEGATIVES]
    for _ in range(count):
        text, spans = "", []
        for kind, template in rng.choices(templates, k=3):
            text = _append_filler_words(text, rng)
            prefix, *segments = re.split("[«»]", _fill_template(template, rng))
            if segments:
                start = len(text) + len(prefix)
                spans.append(Span(kind, start, start + len(segments[0])))
            text += "".join(
                [prefix, *segments, rng.choice([" ", " ", " ", ". ", ", "])]
            )
        sentences.append((_append_filler_words(text, rng), spans))
    return sentences


def starter_table(spark: SparkSession, count: int = 1200) -> DataFrame:
    """Return :func:`generate_example_sentences` as a DataFrame of ``text`` and ``spans``."""
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return create_arrow_dataframe(spark, generate_example_sentences(count), schema)
