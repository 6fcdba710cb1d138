"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend only on the number of tables serving each dish, so only those counts are sampled.
Random numbers are generated by hashing a key, which makes each sample deterministic across tasks
and task retries.
"""

import itertools

import numpy as np

from playstrata.llm.arrays import GOLDEN_GAMMA, mix64, find_runs

MAX_EXACT_CUSTOMERS = 64
POISSON_MEAN = 10
POISSON_TERMS = 32
NEWTON_STEPS = 8


def derive_keys(keys: np.ndarray, stream_id: int) -> np.ndarray:
    """Derive random keys that are independent of the input keys and of those for any other ``stream_id``."""
    return mix64(keys + np.uint64((stream_id + 1) * int(GOLDEN_GAMMA) % 2**64))


def draw_log_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates in log space (Marsaglia and Tsang, 2000)."""
    is_small = shapes < 1
    centres = shapes + is_small - 1 / 3
    result = np.where(is_small, np.log(_draw_uniform(derive_keys(keys, 0))) / shapes, 0)
    pending = np.arange(len(shapes))
    for attempt in itertools.count(1):
        if not len(pending):
            return result
        centre = centres[pending]
        attempt_keys = derive_keys(keys[pending], attempt)
        normal = _draw_normal(attempt_keys)
        cube = np.maximum(1 + normal / np.sqrt(9 * centre), 1e-100) ** 3
        accepted = np.log(_draw_uniform(attempt_keys)) < normal**2 / 2 + centre * (
            1 - cube + np.log(cube)
        )
        result[pending[accepted]] += np.log(centre * cube)[accepted]
        pending = pending[~accepted]


def draw_table_counts(
    customers: np.ndarray, log_weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the number of tables for each dish, given its customer count and per-table log weight.

    The probability of ``t`` tables for ``c`` customers is proportional to ``S(c, t) * weight ** t``, where the
    generalised Stirling number ``S`` sums over seating arrangements. Sampling is exact up to
    ``MAX_EXACT_CUSTOMERS``, and uses a saddle-point approximation above that.
    """
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[np.argsort(customers[exact_idx])]
    stirling = log_stirling(MAX_EXACT_CUSTOMERS, discount)
    for start, size in zip(*find_runs(customers[exact_idx])):
        dish_idx = exact_idx[start : start + size]
        count = customers[exact_idx[start]]
        tables[dish_idx] += _draw_categorical(
            stirling[count, 1 : count + 1], log_weights[dish_idx], keys[dish_idx]
        )
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[approx_idx] += _draw_additional_tables(
        customers[approx_idx] - 1, log_weights[approx_idx], discount, keys[approx_idx]
    )
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute log generalised Stirling numbers, indexed by customer and table count up to ``max_customers``."""
    result = np.full((max_customers + 1, max_customers + 1), -np.inf)
    result[0, 0] = 0
    for n in range(max_customers):
        existing_table_terms = result[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        result[n + 1, 1 : n + 2] = np.logaddexp(
            result[n, : n + 1], np.append(existing_table_terms, -np.inf)
        )
    return result


def _draw_additional_tables(
    customers: np.ndarray, log_weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the number of tables beyond the first, approximated as Poisson for small means and normal otherwise."""
    logit = target = np.log(customers) - log_weights
    for _ in range(NEWTON_STEPS):
        log_complement = -np.logaddexp(0, logit)
        logit = logit - (logit + discount * log_complement - target) / (
            1 - discount * np.exp(logit + log_complement)
        )
    log_complement = -np.logaddexp(0, logit)
    log_mean = log_weights + np.log(-np.expm1(discount * log_complement) / discount)
    mean = np.exp(log_mean)
    complement = np.exp(log_complement)
    variance = np.maximum(
        mean - customers * complement / (1 - discount + discount * complement), 0
    )
    tables = np.rint(mean + np.sqrt(variance) * _draw_normal(keys)).astype(np.int64)
    use_poisson = mean < POISSON_MEAN
    log_factorials = np.cumsum(np.log(np.maximum(np.arange(POISSON_TERMS), 1)))
    tables[use_poisson] = _draw_categorical(
        -log_factorials, log_mean[use_poisson], keys[use_poisson]
    )
    return np.clip(tables, 0, customers)


def _draw_categorical(
    log_coefficients: np.ndarray, log_weights: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """For each weight, sample ``k`` with probability proportional to ``coefficient[k] * weight ** k``."""
    terms = (
        np.outer(np.arange(len(log_coefficients)), log_weights)
        + log_coefficients[:, None]
    )
    cumulative = np.cumsum(np.exp(terms - terms.max(axis=0)), axis=0)
    return (cumulative < _draw_uniform(keys) * cumulative[-1]).sum(axis=0)


def _draw_uniform(keys: np.ndarray) -> np.ndarray:
    return ((keys >> 12) + 0.5) / 2**52


def _draw_normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_draw_uniform(derive_keys(keys, 0)))) * np.cos(
        2 * np.pi * _draw_uniform(derive_keys(keys, 1))
    )
