"""URL filtering with allow/block rules, falling back to two character-level language models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.corpus import ascii_lower, sanitise_text
from postpulse.llm.markov import MarkovPair
from postpulse.llm.training import Calibration, SampleBound
from postpulse.llm.workers import broadcast_model
from postpulse.sources.folders import scratch_scope
from postpulse.sources.scratch import materialize

TRAINING_SAMPLE = SampleBound(rows=50_000, text_bytes=2**20)
MAX_RULES = 2_000_000

_HOLDOUT_MODULUS = 5
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


@dataclass(frozen=True)
class Rule:
    """Matches URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or not self.host:
            raise ValueError("a rule needs a host, and the verdict 'allow' or 'block'")

    @property
    def name(self) -> str:
        """The rule's display name, such as `example.org/docs/`."""
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` of `url`, the longest matching `rule`, and its `verdict`.

    The host runs from the first `://` up to `/`, `?` or `#`, with A to Z lowercased. The path
    runs from there up to `?` or `#`. Both are empty for a null URL or one without `://`. If no
    rule matches, `rule` and `verdict` are null. Block rules take precedence on a tie in length.
    Rows are evaluated independently, and input columns with these four names are replaced.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can be broadcast")
    rules_by_host = defaultdict(list)
    for rule in rules:
        rules_by_host[rule.host].append(rule)
    max_depth = max((host.count(".") + 1 for host in rules_by_host), default=0)
    rules_bc = broadcast_model(pages.sparkSession, dict(rules_by_host))

    def find_longest_match(host: str, path: str) -> tuple[str, str] | None:
        host_parts = host.rsplit(".", max_depth)
        matches = (
            (rule.name, rule.verdict)
            for start in range(len(host_parts))
            for rule in rules_bc.value.get(".".join(host_parts[start:]), ())
            if path.startswith(rule.path)
        )
        return max(
            matches,
            key=lambda match: (len(match[0]), match[1] == "block", match[0]),
            default=None,
        )

    @F.arrow_udf("STRUCT<rule: STRING, verdict: STRING>")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(find_longest_match, hosts.to_pylist(), paths.to_pylist()),
            _RULE_MATCH_TYPE,
        )

    host = ascii_lower(F.regexp_extract(sanitise_text("url"), _HOST_AND_PATH, 1))
    path = F.regexp_extract(sanitise_text("url"), _HOST_AND_PATH, 2)
    rule_match = match_rules(host, path)
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": rule_match["rule"],
            "verdict": rule_match["verdict"],
        }
    )


@dataclass(frozen=True)
class UrlModel:
    """Character-level models of allowed and blocked URLs, with a calibrated likelihood ratio."""

    models: MarkovPair
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_history: int = 6,
        sample: SampleBound = TRAINING_SAMPLE,
    ) -> UrlModel:
        """Train on the `url` of rows whose `verdict` is allow or block; other rows are ignored.

        Verdicts may come from `apply_rules` or from manually curated lists. URLs are deduplicated
        and a fifth are held out. `sample` limits how many of the rest are used for training, and
        therefore the model size. Calibration uses all URLs outside the training sample. If those
        do not include both verdicts, every URL gets the smoothed fraction of blocked URLs as its
        probability.
        """
        label = (F.col("verdict") == "block").cast("int").alias("label")
        with scratch_scope():
            labelled = materialize(
                pages.filter(F.col("verdict").isin("allow", "block"))
                .select(_normalised_url().alias("text"), label)
                .distinct()
            )
            is_holdout = F.crc32(F.col("text").cast("binary")) % _HOLDOUT_MODULUS == 0
            training_urls = sample.draw_texts(
                sample.draw_rows(labelled.filter(~is_holdout), "text")
            )
            models = MarkovPair.fit(training_urls, max_history)
            calibration_urls = labelled.join(
                F.broadcast(training_urls.select("text")), "text", "anti"
            )
            log_ratio = _log_ratio(pages.sparkSession, models, F.col("text")).alias(
                "value"
            )
            return cls(
                models, Calibration.fit(calibration_urls.select(log_ratio, "label"))
            )

    def judge(
        self, pages: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Run `apply_rules`, using the models' `verdict` where no rule matches. Does not shuffle.

        Also adds or replaces `log_ratio`, the per-character log-likelihood under the blocked model
        minus that under the allowed model, and its calibrated `block_probability`. The models
        block at or above `threshold`. A null URL is scored as an empty string.
        """
        log_ratio = _log_ratio(pages.sparkSession, self.models, _normalised_url())
        probability = self.calibration.probability(log_ratio)
        model_verdict = F.when(probability >= threshold, "block").otherwise("allow")
        verdict = F.coalesce("verdict", model_verdict)
        return apply_rules(pages, rules).withColumns(
            {
                "verdict": verdict,
                "log_ratio": log_ratio,
                "block_probability": probability,
            }
        )


def _normalised_url() -> Column:
    return ascii_lower(sanitise_text("url"))


def _log_ratio(spark: SparkSession, models: MarkovPair, url: Column) -> Column:
    models_bc = broadcast_model(spark, models)

    @F.arrow_udf("double")
    def compute_log_ratio(urls: pa.Array) -> pa.Array:
        allowed, blocked = models_bc.value.log_likelihoods(urls).T
        return pa.array(blocked - allowed)

    return compute_log_ratio(url)
