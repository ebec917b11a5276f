"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict patterns with validation produce the base spans, which are always kept. Loose patterns
generate additional, overlapping candidates: national phone numbers, obfuscated addresses, IPv6
addresses and card numbers adjacent to other digits. Boosted trees score each candidate on its
format and context. A candidate is accepted if it reaches the threshold for its kind, which is
calibrated on held-out examples.

Detection and redaction use only row-level built-in functions, so they need no shuffle or Python
UDF. Each pattern starts only at the beginning of a character run and never recurses, so matching
time is linear in the text length, however long the runs are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.basic import bind, map_values
from postpulse.llm import spans
from postpulse.llm.boosting import BoostedTrees
from postpulse.llm.corpus import sanitise_text
from postpulse.sources.folders import scratch_scope
from postpulse.sources.scratch import materialize

KINDS = ("email", "ip", "card", "phone")


@dataclass(frozen=True)
class CandidateGenerator:
    """Rule that selects matches of `pattern` passing `check`, with `needs` as a prefilter regex."""

    kind: str
    needs: str
    pattern: str
    check: Callable[[Column], Column] = lambda _: F.lit(True)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0)


_DIGIT = "[0-9]"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_PART = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_PHONE_START = r"(?<![0-9A-Za-z])(?:\+|\((?=[0-9]{1,5}\)))?[0-9]"
_OBFUSCATED_AT = r"(?i: ?[\[({]at[\])}] ?| at | @ )"
_OBFUSCATED_DOT = r"(?i: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"

BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: ~value.rlike(rf"(?<![0-9])(?!0*+{_OCTET}?(?![0-9]))[0-9]"),
    ),
    CandidateGenerator("card", _DIGIT, "[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
)

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email", "@", rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*+"
    ),
    CandidateGenerator(
        "email",
        rf"[ \[({{](?i:at|@)[ \])}}] ?{_DOMAIN_LABEL}{_OBFUSCATED_DOT}[\p{{L}}\p{{N}}-]",
        f"{_EMAIL_LOCAL_PART}{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip", _DIGIT, f"(?<![0-9]){_OCTET}(?:{_OBFUSCATED_DOT}{_OCTET}){{3}}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator("card", _DIGIT, "(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<![0-9])[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    # Match the longest run of digit groups, plus the shortest local and national numbers.
    *(
        CandidateGenerator(
            "phone",
            _DIGIT,
            f"{_PHONE_START}(?:[ ()./-]{{0,2}}[0-9]){quantifier}(?![0-9])",
        )
        for quantifier in ("{6,14}", "{6,14}?", "{9,14}?")
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        "(?![0-9])",
    ),
)

# Each feature is the match count of one pattern in the named field of a candidate.
_FEATURES = {
    "value": (
        *(
            "(?s).",
            "[0-9]",
            r"\p{L}",
            r"\.",
            "-",
            " ",
            ":",
            "/",
            r"\(",
            r"[\[{]",
            "@",
            "::",
        ),
        *("[0-9]+", "[0-9]{3,}", "[0-9]{4,}", "[0-9]{5,}", "[0-9]{9,}", r"\b[0-9]\b"),
        *(r"^\+", r"^\(?0", "^[3-6]", "^97[89]", r"^[0-9]{3}\b", r"\b[0-9]{4}$"),
        r"\p{XDigit}{3,4}:",
        r"(?i)\bdot\b",
        r"(?i)\bat\b",
        r"[.\])} ]\p{L}{2,}$",
        r"\b(?:19|20)[0-9]{2}\b",
    ),
    "before": (
        r"[\p{L}\p{N}_]$",
        r"[\p{L}\p{N}][./:,-]$",
        r"[$€£#=] ?$",
        r"[0-9]\)? $",
        r"(?i)\b(?:phone|tel|telephone|telefon|téléphone|teléfono|mobile|cell|fax|call|dial)\b",
        r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
        r"(?i)\b(?:e-?mail|contact|write|reach|courriel|correo)\b",
        r"(?i)\b(?:ip|ipv6|host|server|client|address)\b",
        r"(?i)\b(?:order|invoice|isbn|version|build|serial|tracking|ref|id|total|timestamp)\b",
    ),
    "after": (r"^[\p{L}\p{N}_]", "^[./:,-][0-9]", "^ [0-9]", "^ [0-9]{3}"),
}
_MAX_MATCHES = 40
_HOLDOUT_MODULUS = 4
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted-tree classifier for candidate spans, with a probability threshold per kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, min_precision: float = 0.99) -> PersonalDataModel:
        """Train on rows with a `text` and all of its `spans` (`kind`, `start` and `end`).

        A candidate is labelled positive if it exactly matches a span. A quarter of the texts are
        held out. Each kind gets the lowest threshold, at least 0.5, at which its held-out
        candidates reach `min_precision`. A kind that never reaches it, or has no examples, gets
        base spans only.
        """
        candidate = F.col("candidate")

        def matches_candidate(span: Column) -> Column:
            same_offsets = (span["start"] == candidate["start"]) & (
                span["end"] == candidate["end"]
            )
            return same_offsets & (span["kind"] == candidate["kind"])

        candidates = F.explode(
            bind(
                sanitise_text(),
                lambda text: _generate_candidates(text, CANDIDATE_GENERATORS),
            )
        )
        with scratch_scope():
            labelled_df = materialize(
                examples.select("text", "spans", candidates.alias("candidate")).select(
                    candidate["kind"].alias("kind"),
                    _extract_features(candidate).alias("features"),
                    F.coalesce(
                        F.exists("spans", matches_candidate), F.lit(False)
                    ).alias("label"),
                    (F.xxhash64("text") % _HOLDOUT_MODULUS == 0).alias("held_out"),
                )
            )
            trees = BoostedTrees.fit(labelled_df.filter(~F.col("held_out")))
            scored_df = labelled_df.withColumn(
                "chance", trees.probability(F.col("features"))
            )
            return cls(
                trees,
                _calibrate_thresholds(scored_df.filter("held_out"), min_precision),
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add `spans` with `kind`, `start`, `end` and `is_base` for each match in the full `text`.

        Spans are sorted by start, longest first. Base spans of different kinds may overlap.
        Candidates fully covered by earlier spans are dropped. Null or empty text has no spans.
        Rows are processed independently, and an existing `spans` column is overwritten.
        """

        def meets_threshold(candidate: Column) -> Column:
            probability = bind(_extract_features(candidate), self.trees.probability)
            return probability >= map_values(candidate["kind"], self.thresholds)

        def with_sort_keys(matches: Column, is_added: bool) -> Column:
            return F.transform(
                matches,
                lambda span: F.struct(
                    span["start"].alias("start"),
                    (-span["end"]).alias("shortness"),
                    F.lit(is_added).alias("is_added"),
                    span["kind"].alias("kind"),
                    span["end"].alias("end"),
                ),
            )

        def null_if_redundant(span: Column, previous_end: Column) -> Column:
            fields = (span[name].alias(name) for name in ("kind", "start", "end"))
            is_base = ~span["is_added"]
            should_keep = is_base | (span["end"] > previous_end)
            return F.when(should_keep, F.struct(*fields, is_base.alias("is_base")))

        def detect_spans(text: Column) -> Column:
            accepted = F.filter(
                _generate_candidates(text, CANDIDATE_GENERATORS), meets_threshold
            )
            combined = F.concat(
                with_sort_keys(_generate_candidates(text, BASE_GENERATORS), False),
                with_sort_keys(accepted, True),
            )
            return F.array_compact(
                spans.transform_with_previous_end(
                    F.sort_array(combined), null_if_redundant
                )
            )

        return docs.withColumn("spans", bind(sanitise_text(), detect_spans))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run `find`, then add or overwrite `redacted`: the text with masks such as `[EMAIL]`."""

        def mask(span: Column) -> Column:
            return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

        redacted = spans.replace(sanitise_text(), F.col("spans"), mask)
        return self.find(docs).withColumn("redacted", redacted)


def _generate_candidates(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return all generators' matches, tagged with `kind`. A cheap prefilter skips most texts."""

    def apply_generator(generator: CandidateGenerator) -> Column:
        matches = spans.find_matches(text, generator.pattern)
        valid_matches = F.filter(matches, lambda match: generator.check(match["value"]))
        return F.transform(
            valid_matches, lambda match: match.withField("kind", F.lit(generator.kind))
        )

    def search_with_prefilter(prefilter: str) -> Column:
        matches = [
            apply_generator(generator)
            for generator in generators
            if generator.needs == prefilter
        ]
        return F.when(text.rlike(prefilter), F.concat(*matches)).otherwise(F.array())

    return F.concat(
        *map(
            search_with_prefilter,
            dict.fromkeys(generator.needs for generator in generators),
        )
    )


def _extract_features(candidate: Column) -> Column:
    counts = (
        F.least(F.regexp_count(candidate[field], F.lit(pattern)), F.lit(_MAX_MATCHES))
        for field, patterns in _FEATURES.items()
        for pattern in patterns
    )
    flags = [
        *(candidate["kind"] == kind for kind in KINDS),
        _is_card(candidate["value"]),
    ]
    return F.array(*counts, *(flag.cast("int") for flag in flags))


def _calibrate_thresholds(
    scored_df: DataFrame, min_precision: float
) -> dict[str, float]:
    """Return the lowest threshold per `kind`, in steps of 0.01, that reaches `min_precision`."""
    window = Window.partitionBy("kind").orderBy(F.desc("step"))
    precision_df = (
        scored_df.filter(F.col("chance") >= 0.5)
        .groupBy("kind", F.floor(100 * F.col("chance")).alias("step"))
        .agg(F.count_if("label").alias("right"), F.count("*").alias("all"))
        .withColumn(
            "precision", F.sum("right").over(window) / F.sum("all").over(window)
        )
        .withColumn(
            "threshold", F.lead(F.col("step") + 1, default=50).over(window) / 100
        )
    )
    thresholds_df = (
        precision_df.filter(F.col("precision") >= min_precision)
        .groupBy("kind")
        .min("threshold")
    )
    return dict.fromkeys(KINDS, _UNREACHABLE_THRESHOLD) | dict(thresholds_df.collect())
