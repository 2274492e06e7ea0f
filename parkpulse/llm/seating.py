"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish. With
discount d, the arrangements of c customers at t tables have total weight S(c, t), a generalised
Stirling number (Teh, 2006). A restaurant's dishes are coupled by a single factor that depends on
its total table count T: the T-th moment of d times a gamma variable. Conditioned on this auxiliary
variable, the table opening rate, dishes are independent, each with

    P(t tables) ~ S(c, t) * (opening rate * parent probability of the dish) ** t.

All dishes of all restaurants can therefore be resampled in parallel, however they are partitioned.
"""

from dataclasses import dataclass

import numpy as np

from parkpulse.llm.batches import find_run_starts

MAX_TABULATED = 256


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def opening_rates(
        self, table_counts: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's opening rate given its total table count."""
        return self.discount * rng.gamma(self.strength / self.discount + table_counts)

    def predictive(
        self,
        customer_counts: np.ndarray,
        table_counts: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_probs: np.ndarray,
    ) -> np.ndarray:
        """Return predictive probabilities from dish counts, restaurant totals and the parent."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent_probs
        return (customer_counts - self.discount * table_counts + new_table_weight) / (
            self.strength + total_customers
        )

    def reseat(
        self, customer_counts: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count. ``rates`` is opening rate times parent probability.

        Sampling is exact for up to ``MAX_TABULATED`` customers. Above that, the mean and variance
        come from a saddle-point approximation of the Stirling numbers' generating function.
        """
        table_counts = np.minimum(customer_counts, 1)
        rates = np.maximum(rates.astype(np.float64), 1e-100)
        is_large = customer_counts > MAX_TABULATED
        table_counts[is_large] = self._reseat_many(
            customer_counts[is_large], rates[is_large], rng
        )

        exact_indices = np.flatnonzero((customer_counts > 1) & ~is_large)
        exact_indices = exact_indices[
            np.argsort(customer_counts[exact_indices], kind="stable")
        ]
        log_stirling = self.log_stirling(MAX_TABULATED)
        for dish_indices in np.split(
            exact_indices, find_run_starts(customer_counts[exact_indices])
        )[1:]:
            support = np.arange(1, customer_counts[dish_indices[0]] + 1)[:, None]
            log_weights = log_stirling[len(support), support] + support * np.log(
                rates[dish_indices]
            )
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[dish_indices] = 1 + (
                cum_weights < rng.random(len(dish_indices)) * cum_weights[-1]
            ).sum(axis=0)
        return table_counts

    def log_stirling(self, max_count: int) -> np.ndarray:
        """Build a lookup table of log S(c, t) for c and t up to ``max_count``."""
        log_s = np.full((max_count + 1, max_count + 1), -np.inf)
        log_s[0, 0] = 0
        for c in range(max_count):
            log_s[c + 1, 1:] = log_s[c, :-1]
            t = np.arange(1, c + 1)
            existing_table_term = log_s[c, t] + np.log(c - self.discount * t)
            log_s[c + 1, t] = np.logaddexp(log_s[c + 1, t], existing_table_term)
        return log_s

    def _reseat_many(
        self, customer_counts: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample approximate table counts for dishes with large customer counts.

        Apart from the first customer's table, there is a Poisson number of tables with independent
        sizes. The sizes are exponentially tilted, by bisection on the tilt's ``odds``, until their
        expected sum is the customer count. Conditioning on that sum then narrows the Poisson
        distribution to a binomial.
        """
        one_minus_discount = 1 - self.discount
        low = np.full(len(rates), -60.0)
        high = np.full(len(rates), 60.0)
        for _ in range(48):
            mid = (low + high) / 2
            odds = np.exp(mid)
            other_table_customers = rates * odds * (1 + odds) ** -self.discount
            is_below_target = (
                other_table_customers + one_minus_discount * odds < customer_counts - 1
            )
            low = np.where(is_below_target, mid, low)
            high = np.where(is_below_target, high, mid)
        mean = -rates / self.discount * np.expm1(-self.discount * np.log1p(odds))
        variance_of_sum = other_table_customers * (
            1 + one_minus_discount * odds
        ) + one_minus_discount * odds * (1 + odds)
        trials = np.clip(
            np.rint((mean / other_table_customers) ** 2 * variance_of_sum),
            1,
            customer_counts - 1,
        )
        return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
