"""Labelled sentences with synthetic PII and hard negatives, for training when no real labels are available."""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.expressions import bind_once
from filmlake.llm.pii_candidates import iban_remainder

# Each placeholder in a template is replaced with a random character from its alphabet.
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": "2345678",
    "~": string.ascii_lowercase,
    "`": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_uppercase + "234567",
}

API_KEY_TEMPLATES = [
    "AKIA" + "&" * 16,
    "ghp_#" + "*" * 35,
    "sk-#" + "*" * 31,
    "xoxb-######-" + "*" * 20,
]
DATE_TEMPLATES = [
    "20^#-0^-1#",
    "1#.0^.19##",
    "0^/2#/20##",
    "19##-0^-2# 1#:^#",
    "19##-20##",
    "1#:3#:4#",
]
AMOUNT_TEMPLATES = [
    "^.###.###",
    "^# ### ###",
    "^## ### ###",
    "^#####.##",
    "#.#######",
    "^##.###.###",
]
LONG_NUMBER_TEMPLATES = [
    "^########",
    "^#########",
    "1############",
    "#" * 16,
    "#### #### #### ####",
    "0#######",
]

NO_PREFIX = [""]
PHONE_PREFIXES = [
    "call ",
    "Call me at ",
    "Tel. ",
    "tel: ",
    "Phone: ",
    "my phone number is ",
    "Telefon ",
    "móvil ",
    "fax ",
]
IDENTITY_PREFIXES = [
    "SSN ",
    "SSN: ",
    "social security number ",
    "tax id ",
    "my ssn is ",
    "passport ",
]
BANK_PREFIXES = ["IBAN ", "IBAN: ", "account ", "Konto ", "transfer to "]
EMAIL_PREFIXES = ["email ", "write to ", "Contact: ", "reach me: "]
DEVICE_PREFIXES = ["MAC ", "host ", "IPv6 address ", "client "]
PASSWORD_PREFIXES = [
    "password=",
    "Password: ",
    "pwd=",
    'secret = "',
    "Passwort: ",
    "db_password='",
]
TOKEN_PREFIXES = [
    'token = "',
    "token=",
    "api_key=",
    "API key: ",
    "Bearer ",
    "secret: ",
    "the access token is ",
]
REFERENCE_PREFIXES = [
    "order ",
    "Order #",
    "invoice no. ",
    "ref: ",
    "serial ",
    "SKU ",
    "tracking number ",
    "part ",
    "ticket ",
]
CHECKSUM_PREFIXES = ["commit ", "sha1: ", "md5=", "checksum ", "hash = "]
SETTING_PREFIXES = [
    "mode=",
    "Note: ",
    'name = "',
    "Subject: ",
    "color: ",
    "file=",
    "Source: ",
]

# Each entry is (PII kind or None for hard negatives, value templates, context prefixes).
EXAMPLE_TEMPLATES = [
    (
        "telephone",
        ["(^##) ###-####", "^##-###-####", "^##.###.####", "1-^##-###-####"],
        PHONE_PREFIXES + NO_PREFIX * 9,
    ),
    (
        "telephone",
        [
            "0^# #### ####",
            "0^ ## ## ## ##",
            "0^## #######",
            "0^#/########",
            "(0^#) ### ####",
        ],
        PHONE_PREFIXES,
    ),
    (
        "telephone",
        ["^#########", "^## ### ####", "^## ### ###", "^##-####", "00^# ### #######"],
        PHONE_PREFIXES,
    ),
    ("identity", ["^0#-^#-###^", "1##-#^-^###"], IDENTITY_PREFIXES + NO_PREFIX * 6),
    ("identity", ["^## ## ####", "^########"], IDENTITY_PREFIXES),
    (
        "account",
        [
            "DE00 #### #### #### #### ##",
            "GB00 ```` #### #### #### ##",
            "FR00" + "#" * 23,
        ],
        BANK_PREFIXES + NO_PREFIX * 5,
    ),
    (
        "account",
        ["ES00 #### #### #### #### ####", "NL00````##########", "DE00" + "#" * 18],
        BANK_PREFIXES + NO_PREFIX * 5,
    ),
    (
        "mailbox",
        [
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~.de",
            "~~~## (at) ~~~ (dot) ~~",
        ],
        EMAIL_PREFIXES + NO_PREFIX * 4,
    ),
    (
        "mailbox",
        ["~~~~~~ at ~~~~~~~ dot org", "~~.~~~~ AT ~~~~ DOT com", "~~~~~ @ ~~~~~.net"],
        EMAIL_PREFIXES + NO_PREFIX * 2,
    ),
    (
        "device",
        [
            ":".join(["%%"] * 6),
            ":".join(["%%%%"] * 8),
            "2001:%%%:%%::%%%%",
            "fe80::%%%%:%%",
        ],
        DEVICE_PREFIXES + NO_PREFIX,
    ),
    (
        "secret",
        ["%" * 18, "*" * 10, "~~~~~~##", "`~~~~~##!", "~~~~~~~~~", "*" * 16],
        PASSWORD_PREFIXES,
    ),
    ("secret", ["%" * 40, "%" * 32, "#" + "*" * 23, "#" + "*" * 39], TOKEN_PREFIXES),
    ("secret", API_KEY_TEMPLATES, TOKEN_PREFIXES + NO_PREFIX * 7),
    (None, DATE_TEMPLATES, NO_PREFIX + ["date: "]),
    (None, AMOUNT_TEMPLATES, NO_PREFIX + ["$", "total "]),
    (
        None,
        [
            "## ## ## ##",
            "# # # # # # #",
            "19## 19## 20##",
            "^##-^###",
            "######",
            "#####-####",
        ],
        NO_PREFIX + ["pages "],
    ),
    (None, LONG_NUMBER_TEMPLATES, REFERENCE_PREFIXES + NO_PREFIX * 9),
    (
        None,
        ["^##-###-####", "^##-##-####", "###-#######-#######", "0^# #### ####"],
        REFERENCE_PREFIXES,
    ),
    (
        None,
        ["978-#-###-#####-#", "0-###-#####-#", "978##########"],
        NO_PREFIX + ["ISBN ", "ISBN: "],
    ),
    (
        None,
        ["#.##.####", "##.#.#####.####", "3##.###.###.###", "9##.#.##.###"],
        NO_PREFIX + ["version ", "build "],
    ),
    (None, ["+^# ### ##", "+^ ###-####", "+^# (^##) ### ### ### ### ##"], NO_PREFIX),
    (
        None,
        ["``############", "``## #### #### ####", "``##````######"],
        REFERENCE_PREFIXES + NO_PREFIX * 4,
    ),
    (
        None,
        [
            "%" * 40,
            "%" * 32,
            "%" * 64,
            "%" * 12,
            "%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%",
        ],
        CHECKSUM_PREFIXES + NO_PREFIX * 5,
    ),
    (
        None,
        [
            "`" * 17,
            "`" * 20,
            "`" * 26,
            "~~~~~~_~~~~~_##",
            "~~~~-~~~~~-20##",
            "`~~~~~~~~~~##",
        ],
        NO_PREFIX,
    ),
    (
        None,
        [
            "~~~~~~~",
            "`~~~~~~~~~",
            "~~~~.~~~",
            "~~~~~~##",
            "~~~~_~~~~~",
            "%%%%%%",
            "`~~~~~.",
        ],
        SETTING_PREFIXES,
    ),
    (
        None,
        ["https://~~~~~~.com/~~~~/%%%%%%%%%%%%", "http://~~~.~~~~~.org/?id=########"],
        NO_PREFIX,
    ),
    (
        None,
        [
            "look at the dot ~~~~",
            "~~~~ at ~~~~.`~~~ dot",
            "~~~~~ @ #.##",
            "~~~ at ~ dot ~~~~~~",
        ],
        NO_PREFIX,
    ),
]
OPENING_TEMPLATES = [
    "",
    "`~~~ ~~ ~~~~~~ ",
    "~~~~~ ~~~~~~~~, ~~~ ",
    "~~~~~~~ ~~~~.\n",
    "`~~~~~ ~~~~ ~~~~~~~~~ ~~ ~~~~~. ",
]
CLOSING_TEMPLATES = [
    "",
    " ~~~~ ~~~~~~.",
    ", ~~~ ~~~~~",
    "\n`~~~~ ~~~",
    " ~~ ~~~~~~~~ ~~~",
    "; ~~~~",
]


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 5_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and PII ``spans``, with one span per positive example and none per hard negative."""

    def random_index(salt: str, num_choices: Column, *extra_keys: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), "id", F.lit(salt), *extra_keys), num_choices
        ).cast("int")

    def random_choice(salt: str, options: Column) -> Column:
        return F.get(options, random_index(salt, F.size(options)))

    def render_random_template(salt: str, templates: Column) -> Column:
        alphabets = F.from_json(
            F.lit(json.dumps(PLACEHOLDER_ALPHABETS)), "map<string,string>"
        )

        def fill_placeholder(character: Column, i: Column) -> Column:
            alphabet = F.coalesce(F.try_element_at(alphabets, character), character)
            return F.substr(
                alphabet, random_index(salt, F.length(alphabet), i) + 1, F.lit(1)
            )

        return F.array_join(
            F.transform(
                F.regexp_extract_all(random_choice(salt, templates), F.lit("(?s)."), 0),
                fill_placeholder,
            ),
            "",
        )

    def set_iban_check_digits(value: Column) -> Column:
        valid_iban = F.overlay(
            value, F.lpad((98 - iban_remainder(value)).cast("string"), 2, "0"), 3
        )
        return F.when(F.col("kind") == "account", valid_iban).otherwise(value)

    example_specs = json.dumps(
        [
            {"kind": kind, "formats": templates, "cues": prefixes}
            for kind, templates, prefixes in EXAMPLE_TEMPLATES
        ]
    )
    example_specs = F.from_json(
        F.lit(example_specs),
        "array<struct<kind: string, formats: array<string>, cues: array<string>>>",
    )
    examples_df = (
        spark.range(num_examples)
        .select("id", random_choice("form", example_specs).alias("form"))
        .select("id", "form.*")
    )
    examples_df = examples_df.select(
        "kind",
        F.concat(
            render_random_template("opening", F.lit(OPENING_TEMPLATES)),
            random_choice("cue", F.col("cues")),
        ).alias("before"),
        bind_once(
            render_random_template("value", F.col("formats")), set_iban_check_digits
        ).alias("value"),
        render_random_template("closing", F.lit(CLOSING_TEMPLATES)).alias("after"),
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
    )
    text = F.concat(
        "before", "value", F.regexp_extract("before", """["']$""", 0), "after"
    )
    return examples_df.select(
        text.alias("text"),
        F.filter(F.array(span), lambda x: x["kind"].isNotNull()).alias("spans"),
    )
