"""Sample the table count of a dish in a Pitman-Yor restaurant from its Gibbs conditional.

Predictions depend on a seating arrangement only through its table counts. With discount d, the
arrangements of c customers at t tables have total weight S_d(c, t) * x ** t, where S_d is a
generalised Stirling number (Teh, 2006) and x is the weight of opening a new table.
"""

import functools

import numpy as np

_MAX_TABULATED_CUSTOMERS = 256
_MAX_CELLS_PER_BATCH = 1_000_000


def sample_table_counts(
    customers: np.ndarray,
    table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count of each dish. Every dish must have at least one customer.

    Sampling is exact for up to 256 customers. Above that, the Stirling numbers are replaced by
    their saddle-point approximation, which becomes more accurate as the customer count grows.
    """
    log_weights = np.log(np.maximum(table_weights, 1e-300))
    tables = np.ones(len(customers), np.int64)
    capped_counts = np.minimum(customers, _MAX_TABULATED_CUSTOMERS + 1).astype(
        np.uint16
    )
    order = np.argsort(capped_counts, kind="stable")
    ends = np.searchsorted(
        capped_counts[order], np.arange(_MAX_TABULATED_CUSTOMERS + 1), "right"
    )
    for count in range(2, _MAX_TABULATED_CUSTOMERS + 1):
        for start in range(ends[count - 1], ends[count], _MAX_CELLS_PER_BATCH // count):
            dishes = order[
                start : min(start + _MAX_CELLS_PER_BATCH // count, ends[count])
            ]
            tables[dishes] = _sample_exact(count, log_weights[dishes], discount, rng)
    dishes = order[ends[-1] :]
    tables[dishes] = _sample_approximate(
        customers[dishes], log_weights[dishes], discount, rng
    )
    return tables


@functools.lru_cache(maxsize=4)
def log_stirling_numbers(
    discount: float, max_customers: int = _MAX_TABULATED_CUSTOMERS
) -> np.ndarray:
    """Tabulate log S_d(c, t) at `[c, t]` using S(c + 1, t) = S(c, t - 1) + (c - d t) S(c, t)."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for count in range(1, max_customers):
        tables = np.arange(1, count + 1)
        existing_table_term = (
            np.log(count - discount * tables) + log_stirling[count, tables]
        )
        log_stirling[count + 1, tables] = np.logaddexp(
            existing_table_term, log_stirling[count, tables - 1]
        )
        log_stirling[count + 1, count + 1] = 0
    return log_stirling


def _sample_exact(
    count: int, log_weights: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    tables = np.arange(1, count + 1)
    logits = log_stirling_numbers(discount)[count, tables, None] + np.outer(
        tables, log_weights
    )
    cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
    return 1 + (cum_weights < cum_weights[-1] * rng.random(len(log_weights))).sum(
        axis=0
    )


def _sample_approximate(
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts as 1 plus a beta-binomial matching the saddle-point mean and variance.

    Seating arrangements have the generating function exp(x * (1 - (1 - z) ** d) / d), whose saddle
    point for n customers solves n = x * z * (1 - z) ** (d - 1). It is found by bisection on the
    log odds of z.
    """
    trials = customers - 1
    log_odds = np.zeros(len(trials))
    for step in 256 * 0.5 ** np.arange(45):
        log_implied_count = (
            log_weights + log_odds - discount * np.logaddexp(0, log_odds)
        )
        log_odds += np.where(log_implied_count < np.log(trials), step, -step)
    mean = (
        np.exp(log_weights)
        * -np.expm1(-discount * np.logaddexp(0, log_odds))
        / discount
    )
    variance = mean - trials / (1 + (1 - discount) * np.exp(log_odds))
    mean_prob = (mean / trials).clip(1e-15, 1 - 1e-15)
    overdispersion = (variance / (trials * mean_prob * (1 - mean_prob)) - 1).clip(
        1e-6, trials / 2
    )
    concentration = (trials - 1) / overdispersion - 1
    probabilities = rng.beta(concentration * mean_prob, concentration * (1 - mean_prob))
    return 1 + rng.binomial(trials, probabilities)
