"""Synthetic training examples for `PersonalDataModel`, for corpora without annotated spans.

Every value is generated by filling a template with pseudo-random characters, then embedded in a
short sentence. Prefer training on your own annotated texts when available.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.basic import map_values
from postpulse.llm.personal_data import extract_digits, luhn_sum

# Each placeholder expands to one character of its alphabet, or up to three consecutive ones for `*`
# so that word lengths vary. `!` is a valid card check digit, and `?` is an invalid one.
_ALPHABETS = {
    "#": digits,
    "%": "23456789",
    "^": "0123456789abcdef",
    "*": ascii_lowercase,
    "~": "éèüöäñçíß",
}

# Templates that are recognisable as personal data without context.
_EMAIL_TEMPLATES = (
    *("****.*****@******.com", "*****##@****.***.org", "**~*.##@****#.*******.net"),
    *(
        "~***@*****.de",
        "****@**~***.fr",
        "***_**+***@***-****.co.uk",
        "**~***.**~@*****.es",
    ),
    *("***** [at] ****** [dot] com", "****.***(at)*****.org", "****[at]****[.]net"),
    *("*****## at ****** dot com", "****{at}*****{dot}io", "****.**** @ ******.com"),
    *("***.**** AT ***** DOT edu", "****** (at) **** (dot) ** (dot) uk"),
)
_IP_TEMPLATES = (
    *("1##.##.#.1##", "%#.1##.##.%", "1##[.]##[.]#[.]%#", "%#.1##.%#[.]1##"),
    *(
        "1## dot %# dot # dot 1##",
        "2^^^:^^^^:^^^^:^^^:^^^^:^^:^^^^:^^^^",
        "2^^^:^^^::^^^^:^",
    ),
    *("fe80::^^^^:^^^^:^^^^:^^^^", "2^^^:^^^^:^^::^", "2^^^:^^^:^^^^::^^^^:^^^:^^^^"),
)
_CARD_TEMPLATES = (
    *("4##############!", "5##############!", "###############!", "3#############!"),
    *(
        "4### #### #### ###!",
        "5###-####-####-###!",
        "4###.####.####.###!",
        "3### ###### ####!",
    ),
)
_PHONE_TEMPLATES = (
    *(
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (###) ###-####",
        "1-8##-%##-####",
    ),
    *(
        "+1-%##-%##-####",
        "+%# ## #### ####",
        "+%# ### #######",
        "+%###########",
        "(%##)%##-####",
    ),
    *(
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%### ######",
        "00%# ## ### ####",
        "(0%#) #### ####",
    ),
)

# Templates that count as personal data only when preceded by a context keyword.
_BARE_PHONE_TEMPLATES = (
    "%##%######",
    "%## %## ####",
    "%##-####",
    "0%#########",
    "%## ## ## ##",
)
_INVALID_CARD_TEMPLATES = (
    "###############?",
    "4### #### #### ###?",
    "####-####-####-###?",
)

# Templates that resemble personal data but are not.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#/0#/19##",
        "0%.0%.20##",
        "20##-0#-2# 1#:3#:0#",
        "19##-20##",
        "1#:2#:4#",
    ),
    *("978-#-###-#####-#", "978##########", "0-###-#####-#", "%.#########", "%####.##"),
    *(
        "% ### ###",
        "%# ### ### ###",
        "%.###.###",
        "#####-####",
        "1#########",
        "1############",
    ),
    *(
        "#.#.##.#.#",
        "1.3.6.1.#.#.###.#",
        "9##.%##.%##.9##",
        "#.##.####.###",
        "%# %# %# %# %#",
    ),
    *(
        "19## 19## 20## 20##",
        "# # # # # # # #",
        "+%# ###",
        "+% ### ###",
        "+%################",
    ),
    *(
        "^^^^#############^^^^^^^^",
        "########^^^^^^^^^^^^",
        "^^^^^^^^-####-####-####-^^^^^^^^^^^^",
    ),
    *(
        "^^:^^:^^:^^:^^:^^",
        "*****@#.##.#",
        "****@*********",
        "**@##",
        "**** at ******.***",
    ),
    *(
        "***** at *****.com",
        "## @ #.##",
        "*** at ##.##",
        "cafe::add",
        "%######",
        "%########",
    ),
)

# Context placed before and after a value.
_GENERIC_PREFIXES = (
    *(
        "",
        "**** ",
        "the ***** ** ",
        "*** ******, ",
        "*****.\n",
        "***** (",
        '**** "',
        "**** | ",
    ),
    *("****: ", "of ***~** and ", "**** - "),
)
_PHONE_PREFIXES = (
    "phone: ",
    "Tel. ",
    "call me on ",
    "mobile ",
    "Fax: ",
    "Telefon ",
    "my cell is ",
)
_CARD_PREFIXES = (
    "card number ",
    "Visa: ",
    "paid with credit card ",
    "carte ",
    "tarjeta no. ",
)
_EMAIL_PREFIXES = ("email: ", "contact ", "write to ", "E-mail me, ")
_IP_PREFIXES = ("IP: ", "from host ", "client address ", "server ")
_OTHER_PREFIXES = (
    *(
        "order ",
        "invoice no. ",
        "ISBN ",
        "version ",
        "build ",
        "serial: ",
        "tracking code ",
    ),
    *("ref ", "id=", "total $", "timestamp ", "https://****.com/***/", "**-"),
)
_SUFFIXES = (
    "",
    " ****",
    ". The ***",
    ", *** ****",
    "\n*****",
    ") ***",
    '" **',
    " | ***",
    " ## ****",
)

# (kind, templates, prefixes) for each group of examples. A kind of None marks negative examples.
_TEMPLATE_GROUPS = (
    ("email", _EMAIL_TEMPLATES, _GENERIC_PREFIXES + _EMAIL_PREFIXES),
    ("ip", _IP_TEMPLATES, _GENERIC_PREFIXES + _IP_PREFIXES),
    ("card", _CARD_TEMPLATES, _GENERIC_PREFIXES + _CARD_PREFIXES),
    ("phone", _PHONE_TEMPLATES, _GENERIC_PREFIXES + _PHONE_PREFIXES),
    ("phone", _BARE_PHONE_TEMPLATES, _PHONE_PREFIXES),
    ("card", _INVALID_CARD_TEMPLATES, _CARD_PREFIXES),
    (
        None,
        _BARE_PHONE_TEMPLATES + _INVALID_CARD_TEMPLATES,
        _GENERIC_PREFIXES + _OTHER_PREFIXES,
    ),
    (None, _HARD_NEGATIVE_TEMPLATES, _GENERIC_PREFIXES),
    (None, _HARD_NEGATIVE_TEMPLATES, _GENERIC_PREFIXES + _OTHER_PREFIXES),
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate rows of a short `text` with one value and its `spans` (empty for negatives)."""

    def random_int(upper_bound: Column | int, *salts: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", *salts), F.lit(upper_bound)).cast(
            "int"
        )

    def sample_template(name: str, options_by_group: Sequence[Sequence[str]]) -> Column:
        encoded_options = F.lit(["\0".join(options) for options in options_by_group])
        options = F.split(encoded_options[F.col("family")], "\0")
        return options[random_int(F.size(options), F.lit(name))].alias(name)

    def fill_template(name: str) -> Column:
        def expand_placeholder(char: Column, position: Column) -> Column:
            alphabet = F.coalesce(map_values(char, _ALPHABETS), char)
            offset = random_int(
                F.greatest(F.length(alphabet), F.lit(1)), F.lit(name), position
            )
            length = F.when(
                char == "*", 1 + random_int(1 + random_int(3), position)
            ).otherwise(1)
            return F.substring(alphabet, offset + 1, length)

        return F.array_join(
            F.transform(F.split(name, ""), expand_placeholder), ""
        ).alias(name)

    kinds, templates, prefixes = zip(*_TEMPLATE_GROUPS)
    check_digit = F.pmod(
        -luhn_sum(F.concat(extract_digits(F.col("value")), F.lit("0"))), F.lit(10)
    )
    invalid_digit = (check_digit + 1 + random_int(9)) % 10
    value = F.regexp_replace(
        F.regexp_replace("value", "!", check_digit.cast("string")),
        r"\?",
        invalid_digit.cast("string"),
    )
    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return (
        spark.range(num_examples)
        .withColumn("family", (F.col("id") % len(_TEMPLATE_GROUPS)).cast("int"))
        .select(
            "id",
            F.lit(list(kinds))[F.col("family")].alias("kind"),
            sample_template("lead", prefixes),
            sample_template("value", templates),
            sample_template("tail", [_SUFFIXES] * len(_TEMPLATE_GROUPS)),
        )
        .select(
            "id",
            "kind",
            fill_template("lead"),
            fill_template("value"),
            fill_template("tail"),
        )
        .select(
            F.concat("lead", value, "tail").alias("text"),
            F.when(F.isnotnull("kind"), F.array(span))
            .otherwise(F.array())
            .alias("spans"),
        )
    )
