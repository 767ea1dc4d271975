"""Resample a corpus to target domain weights using soft domain assignments. Runs entirely in the JVM.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` is expected to contribute ``r * t * p[d]`` tokens
to domain ``d``. The rates minimise the squared errors of the domain totals, each divided by the domain's natural share,
subject to ``r >= 0``. With that weighting, and documents weighted by token count, the gradient's Lipschitz constant is
1, so projected gradient descent needs no line search.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    expr,
    floor,
    lit,
    map_from_arrays,
)

from concilio.llm.corpus import text_hash, uniform, join_decisions
from concilio.llm.domains import DomainClassifier
from concilio.workspace import checkpoint

# Round the totals so that the rates do not depend on task completion order.
_ROUNDING_DIGITS = 9
# Warn if a domain deviates from its target by more than this fraction of the budget.
_ERROR_THRESHOLD = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, with each domain's target (``wanted``) and ``expected`` share of the corpus's tokens.

    ``rates`` has one row per distinct ``doc_id`` and ``text_hash``, with ``n_rows``, ``n_tokens``, the ``posterior``
    map, ``rate`` and ``copies``. ``copies`` is the rate after unbiased stochastic rounding.
    """

    rates: DataFrame
    wanted: Mapping[str, float]
    expected: Mapping[str, float]

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row ``copies`` times. ``docs`` must be the documents the mixture was fitted on."""
        joined_df = join_decisions(
            docs,
            self.rates.select("doc_id", "text_hash", "copies"),
            ["doc_id", text_hash()],
        )
        return joined_df.select(
            "row", explode(array_repeat(lit(True), "copies"))
        ).select("row.*")


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = math.inf,
    max_training_rows: int = 20_000,
    max_steps: int = 100,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates that split ``budget`` times the tokens of ``docs`` among domains in proportion to ``targets``.

    The classifier is trained on at most ``max_training_rows`` of ``labels`` (``doc_id``, ``domain``). The rates are
    fitted on all documents, until a step changes no domain's share by more than ``tolerance``. Target domains with no
    labelled words are dropped and the rest renormalised; if none remain, every rate equals the budget. Rates have no
    upper bound unless ``max_rate`` is set. An infeasible target is approximated as closely as possible and reported in
    a warning. A text with no words is assigned the domain priors, and identical rows each get the same number of
    copies.
    """
    if min(targets.values(), default=0) < 0 or not 0 <= budget <= max_rate:
        raise ValueError(
            "Target weights must not be negative, and the budget must lie between 0 and max_rate."
        )
    classifier = DomainClassifier.fit(docs, labels, list(targets), max_training_rows)
    memberships = checkpoint(
        classifier.memberships(docs), tokens="sum(n_rows * n_tokens)"
    )
    weights = [targets[domain] for domain in classifier.domains]
    target_shares = (
        [budget * weight / sum(weights) for weight in weights] if sum(weights) else []
    )

    def compute_shares(rate: Column) -> list[float]:
        weighted_df = memberships.frame.withColumn(
            "given", rate * expr("n_rows * n_tokens") / memberships.measures["tokens"]
        )
        totals = weighted_df.agg(
            *(expr(f"sum(given * posterior[{i}])") for i in range(len(target_shares)))
        ).first()
        return [round(total, _ROUNDING_DIGITS) for total in totals]

    natural_shares = compute_shares(lit(1.0)) if target_shares else []
    steps: list[list[float]] = []
    expected = [budget * share for share in natural_shares]
    while target_shares and len(steps) < max_steps:
        steps.append(
            [
                (actual - target) / max(share, 10.0**-_ROUNDING_DIGITS)
                for actual, target, share in zip(
                    expected, target_shares, natural_shares
                )
            ]
        )
        previous, expected = expected, compute_shares(
            _replay_rate_updates(steps, budget, max_rate)
        )
        if max(abs(new - old) for new, old in zip(expected, previous)) <= tolerance:
            break
    for domain, target, actual in zip(classifier.domains, target_shares, expected):
        if abs(actual - target) > _ERROR_THRESHOLD * budget:
            warnings.warn(
                f"Domain {domain} gets a token share of {actual:.4f} instead of {target:.4f}.",
                stacklevel=2,
            )

    domain_names = array(*map(lit, classifier.domains)).cast("array<string>")
    rates = (
        memberships.frame.withColumn(
            "rate", _replay_rate_updates(steps, budget, max_rate)
        )
        .withColumn(
            "copies",
            floor(col("rate") + uniform("doc_id", "text_hash", lit(seed))).cast("int"),
        )
        .withColumn("posterior", map_from_arrays(domain_names, "posterior"))
    )
    return Mixture(
        rates,
        dict(zip(classifier.domains, target_shares)),
        dict(zip(classifier.domains, expected)),
    )


def _replay_rate_updates(
    steps: Sequence[Sequence[float]], initial_rate: float, max_rate: float
) -> Column:
    """Build an expression for a row's rate after ``steps``, each a list of scaled per-domain errors.

    Replaying the updates per row avoids rewriting the rates table at every gradient descent step.
    """
    history = ", ".join(
        f"array({', '.join(f'{error!r}D' for error in step)})" for step in steps
    )
    gradient = "aggregate(zip_with(posterior, misses, (p, miss) -> p * miss), 0D, (a, b) -> a + b)"
    return expr(
        f"aggregate(CAST(array({history}) AS array<array<double>>), {float(initial_rate)!r}D,"
        f" (rate, misses) -> least(double('{float(max_rate)!r}'), greatest(0D, rate - {gradient})))"
    )
