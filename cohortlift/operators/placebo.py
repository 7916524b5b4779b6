"""Seeded columns for placebo studies.

A user plants a known treatment and a known effect in their own unit table
and checks whether a study recovers it.  Every draw is a pure function of
``(seed, column name, unit key)`` through a 64-bit hash, so results do not
depend on partitioning, task retries or row order, and a lost executor
recomputes exactly the same values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.stats import clip, sigmoid

_TWO_53 = float(2**53)


def uniform(seed: int, name: str, key: Column) -> Column:
    """Uniform draw in (0, 1) from a hash of seed, stream name and key."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), key)
    return (F.pmod(h, F.lit(2**53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: int, name: str, key: Column, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Normal draw by the Box-Muller transform of two uniform streams."""
    u1 = uniform(seed, f"{name}#1", key)
    u2 = uniform(seed, f"{name}#2", key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(float(mean)) + F.lit(float(sd)) * z


def choice(seed: int, name: str, key: Column, levels: list[str], probs: list[float]) -> Column:
    """Weighted categorical draw."""
    if len(levels) != len(probs) or abs(sum(probs) - 1.0) > 1e-9:
        raise ValueError("levels and probabilities must pair up and sum to 1")
    u = uniform(seed, name, key)
    out = F.lit(levels[-1])
    cum = 0.0
    expr = None
    for lv, p in zip(levels[:-1], probs[:-1]):
        cum += p
        expr = F.when(u < F.lit(cum), F.lit(lv)) if expr is None else expr.when(u < F.lit(cum), F.lit(lv))
    return out if expr is None else expr.otherwise(out)


def randint(seed: int, name: str, key: Column, low: int, high: int) -> Column:
    """Integer draw in [low, high), upper bound excluded."""
    return (F.lit(int(low)) + F.floor(uniform(seed, name, key) * F.lit(int(high) - int(low)))).cast("int")


def poisson(seed: int, name: str, key: Column, rate: Column) -> Column:
    """Poisson draw by inverse CDF: the smallest k whose cumulative
    probability reaches the uniform.  The search runs to
    ``rate + 12 sqrt(rate) + 30``, beyond which the tail mass is below
    double precision."""
    u = uniform(seed, name, key)
    lam = rate.cast("double")
    top = F.ceil(lam + F.lit(12.0) * F.sqrt(lam) + F.lit(30.0)).cast("int")
    start = F.struct(F.lit(0).alias("k"), F.exp(-lam).alias("p"), F.exp(-lam).alias("c"))

    def step(acc, i):
        p = acc["p"] * lam / i
        nxt = F.struct(i.alias("k"), p.alias("p"), (acc["c"] + p).alias("c"))
        return F.when(acc["c"] >= u, acc).otherwise(nxt)

    return F.aggregate(F.sequence(F.lit(1), top), start, step, lambda acc: acc["k"]).cast("bigint")


@dataclass(frozen=True)
class Choice:
    levels: list[str]
    probs: list[float]


@dataclass(frozen=True)
class RandInt:
    low: int
    high: int


@dataclass(frozen=True)
class Normal:
    mean: float
    sd: float
    low: float | None = None
    high: float | None = None


def add_random_columns(df: DataFrame, key: str, seed: int, specs: dict[str, object]) -> DataFrame:
    """Add one seeded column per spec: ``Choice`` (weighted categories),
    ``RandInt`` (bounded integers) or ``Normal`` (optionally clipped)."""
    cols = {}
    k = F.col(key)
    for name, spec in specs.items():
        if isinstance(spec, Choice):
            cols[name] = choice(seed, name, k, spec.levels, spec.probs)
        elif isinstance(spec, RandInt):
            cols[name] = randint(seed, name, k, spec.low, spec.high)
        elif isinstance(spec, Normal):
            v = normal(seed, name, k, spec.mean, spec.sd)
            if spec.low is not None and spec.high is not None:
                v = clip(v, spec.low, spec.high)
            cols[name] = v
        else:
            raise TypeError(f"unknown column spec for {name}: {spec!r}")
    return df.withColumns(cols)


def assign_treatment(
    df: DataFrame, key: str, seed: int, score: Column, noise_sd: float = 0.0, out: str = "treated"
) -> DataFrame:
    """Treated with probability ``sigmoid(score + N(0, noise_sd))``; a score
    that depends on covariates plants confounding.  Adds ``out`` and
    ``<out>_probability``."""
    s = score + (normal(seed, f"{out}:noise", F.col(key), 0.0, noise_sd) if noise_sd else F.lit(0.0))
    p = sigmoid(s)
    return df.withColumn(f"{out}_probability", p).withColumn(out, uniform(seed, out, F.col(key)) < p)


@dataclass(frozen=True)
class LogNormal:
    intercept: float
    weight: float
    sd: float


@dataclass(frozen=True)
class Poisson:
    intercept: float
    weight: float
    low: float
    high: float


@dataclass(frozen=True)
class Binary:
    intercept: float
    weight: float
    noise_sd: float
    yes: str = "Yes"
    no: str = "No"


def inject_outcomes(
    df: DataFrame,
    key: str,
    seed: int,
    value: Column,
    treated: Column,
    effect: float,
    specs: dict[str, object],
) -> DataFrame:
    """Add seeded outcomes driven by a value score and a treatment effect on
    the link scale: ``LogNormal`` gives ``exp(b + w v + effect t + N(0, sd))``,
    ``Poisson`` a count with rate ``exp(b + w v + effect t)`` clipped to
    [low, high], ``Binary`` Yes/No text with probability
    ``sigmoid(b + w v + effect t + N(0, noise_sd))``."""
    k = F.col(key)
    t = treated.cast("double")
    cols = {}
    for name, spec in specs.items():
        if isinstance(spec, LogNormal):
            lin = F.lit(spec.intercept) + F.lit(spec.weight) * value + F.lit(effect) * t
            cols[name] = F.exp(lin + normal(seed, name, k, 0.0, spec.sd))
        elif isinstance(spec, Poisson):
            lin = F.lit(spec.intercept) + F.lit(spec.weight) * value + F.lit(effect) * t
            cols[name] = poisson(seed, name, k, clip(F.exp(lin), spec.low, spec.high))
        elif isinstance(spec, Binary):
            lin = F.lit(spec.intercept) + F.lit(spec.weight) * value + F.lit(effect) * t
            p = sigmoid(lin + normal(seed, f"{name}:noise", k, 0.0, spec.noise_sd))
            cols[name] = F.when(uniform(seed, name, k) < p, F.lit(spec.yes)).otherwise(F.lit(spec.no))
        else:
            raise TypeError(f"unknown outcome spec for {name}: {spec!r}")
    return df.withColumns(cols)
