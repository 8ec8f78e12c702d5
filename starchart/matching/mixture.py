"""Mixture model for record pairs, fitted by expectation-maximisation (EM) on pattern counts.

With only a same-person component, the model would classify relatives who live together as matches,
since they also agree far more often than unrelated people. Households are therefore modelled as a
separate component (Winkler, 1993).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

# Comparison name -> outcome -> probability.
OutcomeProbabilities = Mapping[str, Mapping[str, float]]

# Initial outcome probabilities, which also determine what each component represents.
SAME_PERSON_PRIORS: OutcomeProbabilities = {
    "name": {"equal": 0.5, "typo": 0.3, "similar": 0.19, "different": 0.01},
    "birth_date": {"equal": 0.99, "different": 0.01},
    "contact": {"both": 0.4, "one": 0.3, "different": 0.3},
}
SAME_HOUSEHOLD_PRIORS: OutcomeProbabilities = {
    "name": {"equal": 0.001, "typo": 0.009, "similar": 0.49, "different": 0.5},
    "birth_date": {"equal": 0.001, "different": 0.999},
    "contact": {"both": 0.5, "one": 0.499, "different": 0.001},
}
NON_MATCH_PRIORS: OutcomeProbabilities = {
    "name": {"equal": 0.001, "typo": 0.009, "similar": 0.04, "different": 0.95},
    "birth_date": {"equal": 0.001, "different": 0.999},
    "contact": {"both": 0.001, "one": 0.001, "different": 0.998},
}

COMPARISONS = tuple(SAME_PERSON_PRIORS)


@dataclass(frozen=True)
class MixtureComponent:
    """A class of record pairs, with its prior odds versus a non-match and outcome probabilities."""

    prior_odds: float
    chances: OutcomeProbabilities

    def odds(self, pattern: Row) -> float:
        """Return a pattern's posterior odds versus a non-match; null outcomes are neutral."""
        probabilities = (
            self.chances[name].get(pattern[name], 1.0) for name in COMPARISONS
        )
        return (
            self.prior_odds
            * math.prod(probabilities)
            / math.exp(pattern.log_coincidence)
        )

    def odds_column(self) -> Column:
        """Return ``odds`` as a column expression over a DataFrame of compared pairs."""
        probabilities = (
            F.coalesce(outcome_probability(name, self.chances), F.lit(1.0))
            for name in COMPARISONS
        )
        return math.prod(probabilities, start=self.prior_odds) / F.exp(
            "log_coincidence"
        )


def fit(
    patterns: Sequence[Row], total_pairs: int, iterations: int = 50
) -> list[MixtureComponent]:
    """Fit the same-person and same-household components; pairs with no pattern are non-matches."""

    def prior_odds(pair_count: float) -> float:
        return (pair_count + 0.5) / (total_pairs - pair_count + 0.5)

    patterns, priors = sorted(patterns, key=str), (
        SAME_PERSON_PRIORS,
        SAME_HOUSEHOLD_PRIORS,
    )
    components = [
        MixtureComponent(prior_odds(sum(row.pairs for row in patterns) / 3), prior)
        for prior in priors
    ]
    for _ in range(iterations):
        weights = [
            row.pairs / (1 + sum(component.odds(row) for component in components))
            for row in patterns
        ]
        expected_counts = [
            [component.odds(row) * w for row, w in zip(patterns, weights)]
            for component in components
        ]
        components = [
            MixtureComponent(
                prior_odds(sum(counts)),
                estimate_outcome_probabilities(zip(patterns, counts), prior),
            )
            for counts, prior in zip(expected_counts, priors)
        ]
    return components


def estimate_outcome_probabilities(
    pattern_counts: Iterable[tuple[Row, float]], prior: OutcomeProbabilities
) -> OutcomeProbabilities:
    """Return each outcome's relative frequency. The prior counts as one pair to avoid zeros."""
    outcome_counts = {name: Counter(outcomes) for name, outcomes in prior.items()}
    for pattern, pair_count in pattern_counts:
        for name, counter in outcome_counts.items():
            if pattern[name]:
                counter[pattern[name]] += pair_count
    return {
        name: {
            outcome: pair_count / counter.total()
            for outcome, pair_count in counter.items()
        }
        for name, counter in outcome_counts.items()
    }


def outcome_probability(comparison: str, probabilities: OutcomeProbabilities) -> Column:
    """Look up the probability of each row's outcome for the given comparison."""
    outcomes = probabilities[comparison]
    lookup_map = F.map_from_arrays(
        F.lit(list(outcomes)), F.lit(list(outcomes.values()))
    )
    return F.try_element_at(lookup_map, F.col(comparison))
