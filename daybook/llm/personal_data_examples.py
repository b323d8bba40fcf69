"""A small labelled dataset to bootstrap the personal-data model until annotated real texts are available.

Each template is filled several times with random values and surrounded by random words. All data is synthetic.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# <kind:...> annotates a span. Placeholders: {W} capitalised word, {w} lowercase word, or an alphabet code and a length
# (d digits, h hexadecimal digits, u uppercase letters, k uppercase letters and digits, a letters and digits).
# Templates without an annotation are hard negatives.
TEMPLATES = (
    "Mr. <name:{W} {W}>",
    "Mrs <name:{W}>",
    "ask Dr. <name:{W}>",
    "Prof <name:{W} {W}-{W}>",
    "Dear <name:{W} {W}>,",
    "Regards, <name:{W} {W}>",
    "my name is <name:{W} {W}>",
    "Name: <name:{W} {W}>",
    "patient <name:{W} {W}>",
    "lives at <address:{d3} {W} Street>",
    "<address:{d2} {W} Road>",
    "<address:{d4} {W} {W} Avenue>",
    "Address: <address:{d1} {W} Lane, {W} {d5}>",
    "<local_phone:({d3}) {d3}-{d4}>",
    "<local_phone:{d3}-{d3}-{d4}>",
    "call <local_phone:{d3}-{d4}>",
    "Tel: <local_phone:{d4} {d3} {d4}>",
    "phone <local_phone:{d3}.{d3}.{d4}>",
    "<id_number:{d3}-{d2}-{d4}>",
    "SSN: <id_number:{d3}-{d2}-{d4}>",
    "passport number <id_number:{u1}{d8}>",
    "IBAN <id_number:{u2}{d20}>",
    "account <id_number:{d10}>",
    "born on <birth_date:{d4}-{d2}-{d2}>",
    "DOB: <birth_date:{d2}/{d2}/{d4}>",
    "born <birth_date:{d2} March {d4}>",
    "password=<secret:{h18}>",
    "password: <secret:{a10}>",
    "the password is <secret:{W}{d4}>",
    'token = "<secret:{h40}>"',
    "API_KEY='<secret:{a32}>'",
    "secret=<secret:{a14}>",
    "Bearer <secret:{a20}.{a30}.{a20}>",
    "<secret:{u4}{k16}>",
    "<secret:{u9}{d1}{u10}>",
    "<secret:{k24}>",
    "<secret:{w}_{a36}>",
    "{W} {W}",
    "{W} " * 20 + "{W}",
    "{w}. {W}. {W}, {w}",
    "the {W} {W} {W}, Version {d1}.{d1}.",
    "under {u2} {u2}-{u2} {d1}.{d1}.",
    "is {W} {w}",
    "Was {W} {W}",
    "version {d1}.{d2}.{d1}",
    "{d3}.{d3}.{d2}.{d3}",
    "order {d9}",
    "{d16}",
    "{d4} {d4} {d4} {d4}",
    "commit {h40}",
    "ISBN {d3}-{d1}-{d4}-{d4}-{d1}",
    "on {d4}-{d2}-{d2}",
    "on {d2} March {d4}",
    "in {d4}, {d3} {w}",
    "from {d4}-{d4}",
    "page {d3} ({d4})",
    "chapter {d2} {W} {W}",
    '{w} = "{w}"',
    "{w}={d2}",
    "the key {w} the name of the street",
    "a secret {w}, a token {w}",
    "{u1}{d2} {w}{d1}",
    "{u6}!! {u12}!! {u20}!! {u16},!!",
    "{u7} {u13} {u3} {u18}",
    "{w} | {W} | {w}",
    "{w}### {w}*** {W}$$$ {w}%%% {w}&&&",
    "{w}{w}{w}{w} {W}{w}{w}{w}",
    "{w}-{w} {w}'{w}",
    "{w}.{d2}@{w}{d1}.example.com",
    "https://{w}.example.org/{w}/{d4}",
)

_WORD_LENGTHS = (1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14)
_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
}


def generate_seed_examples(
    spark: SparkSession, examples_per_template: int = 16, seed: int = 1
) -> DataFrame:
    """Generate synthetic texts with labelled ``spans``, in code points with exclusive ends."""
    rng = random.Random(seed)
    templates = [
        *TEMPLATES * examples_per_template,
        *(
            _generate_filler_template(12, rng)
            for _ in range(20 * examples_per_template)
        ),
    ]
    examples = [_generate_example(template, rng) for template in templates]
    return spark.createDataFrame(pa.Table.from_pylist(examples), EXAMPLE_SCHEMA)


def _generate_example(template: str, rng: random.Random) -> dict:
    prefix = _generate_filler_template(rng.choice([0, 1, 3, 3]), rng)
    suffix = rng.choice(
        [
            "",
            ".",
            " {w} {w} {w}",
            " {w}, {w} {w}",
            ". {W} {w}",
            ", {w} {w}",
            " {w}. {W}",
        ]
    )
    rendered = re.sub(
        r"\{(\w)(\d*)}",
        lambda match: _generate_value(*match.groups(), rng),
        prefix + template + suffix,
    )
    if not (annotation := re.search(r"<(\w+):(.*)>", rendered)):
        return {"text": rendered, "spans": []}
    span = {
        "kind": annotation[1],
        "start": annotation.start(),
        "end": annotation.start() + len(annotation[2]),
    }
    return {"text": rendered.replace(annotation[0], annotation[2]), "spans": [span]}


def _generate_filler_template(num_words: int, rng: random.Random) -> str:
    """Generate a template of non-PII words with random casing and punctuation."""
    placeholders = rng.choices(
        ["{w}", "{W}", "{u1}", "{u2}", "{u5}"], [12, 6, 1, 1, 1], k=num_words
    )
    separators = rng.choices(
        [" ", ". ", ", ", " | ", "!! ", "? ", ": ", " - "],
        [16, 5, 3, 1, 1, 1, 1, 1],
        k=num_words,
    )
    return "".join(
        placeholder + separator
        for placeholder, separator in zip(placeholders, separators, strict=True)
    )


def _generate_value(type_code: str, length: str, rng: random.Random) -> str:
    if length:
        return "".join(rng.choices(_ALPHABETS[type_code], k=int(length)))
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.choice(_WORD_LENGTHS)))
    return word.capitalize() if type_code == "W" else word
