"""Subgroups that a treatment affects differently.

A small tree is grown on one half of the units and its effects are measured on the other half, so
that a subgroup picked for its lucky outcomes doesn't keep them.  Each level of the tree takes one
aggregation: sums by subgroup, covariate and bin, from which all possible divisions are compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """``covariate`` is at most (a number) or equal to (a text) ``value``, or the opposite."""

    covariate: str
    value: float | str
    holds: bool = True

    def column(self) -> Column:
        c = F.col(self.covariate)
        met = c == self.value if isinstance(self.value, str) else c <= self.value
        return met if self.holds else ~met

    def __str__(self) -> str:
        signs = ("!=", "=") if isinstance(self.value, str) else (">", "<=")
        return f"{self.covariate} {signs[self.holds]} {self.value}"


Subgroup = tuple[Condition, ...]


def subgroup_number(subgroups: list[Subgroup]) -> Column:
    """The number, from 1, of the subgroup that a row belongs to."""
    number = F.lit(len(subgroups))
    for i, conditions in enumerate(subgroups[:-1], 1):
        met = F.lit(True)
        for condition in conditions:
            met = met & condition.column()
        number = F.when(met, i).otherwise(number)
    return number


def _sums(weight: Column, outcome: Column) -> Column:
    """By arm: units of either half, then weighted sums over the half that chooses."""
    w, y, chooses = weight, outcome.cast("double"), F.col("half") == "choose"
    parts = []
    for arm in (F.col("treated"), ~F.col("treated")):
        parts += [F.count_if(arm & chooses), F.count_if(arm & ~chooses)]
        parts += [F.coalesce(F.sum(F.when(arm & chooses, x)), F.lit(0.0)) for x in (w, w * y, w * w, w * w * y, w * w * y * y)]
    return F.array(*[p.cast("double") for p in parts])


def _effect(sums: np.ndarray) -> tuple[float, float]:
    """Difference of the arms' weighted means, and its variance."""
    means, variance = [], 0.0
    for _, _, w, wy, ww, wwy, wwyy in sums.reshape(2, 7):
        means.append(wy / w)
        variance += max(wwyy - 2 * means[-1] * wwy + means[-1] ** 2 * ww, 0.0) / w**2
    return means[0] - means[1], variance


def _divisions(bins: dict, cuts: dict[str, list[float]]) -> list[tuple[Condition, np.ndarray, np.ndarray]]:
    """Every condition that may divide a subgroup, with the sums of both sides."""
    found = []
    for covariate, sums in bins.items():
        whole = sum(sums.values())
        if covariate in cuts:
            below = np.zeros(14)
            for i, cut in enumerate(cuts[covariate]):
                below = below + sums.get(str(i), 0.0)
                found.append((Condition(covariate, cut), below, whole - below))
        else:
            found += [(Condition(covariate, level), of_level, whole - of_level) for level, of_level in sorted(sums.items())]
    return found


def find_subgroups(
    units: DataFrame, outcome: str, weight: Column, numeric: list[str], categorical: list[str],
    depth: int = 3, least: int = 20, bins: int = 16, chance: float = 0.01,
) -> list[Subgroup]:
    """Conditions of the subgroups; a single one without conditions if effects don't differ.

    ``units`` has ``treated``, ``half`` ('choose' or 'measure') and covariates without missing values.
    A subgroup is divided where effects differ most, if so large a difference among all the divisions
    tried has a probability under ``chance``, and if both sides hold at least ``least`` units of each
    arm and half.  Numbers are cut at ``bins`` quantiles.
    """
    shares = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    found = units.agg(*[F.percentile_approx(F.col(c).cast("double"), shares).alias(c) for c in numeric]).first()
    cuts = {c: sorted(set(found[c] or [])) for c in numeric}
    bin_of = {c: sum(((F.col(c) > cut).cast("int") for cut in cuts[c]), F.lit(0)).cast("string") for c in numeric} | {c: F.col(c) for c in categorical}
    entry = F.explode(F.array(*[F.struct(F.lit(c).alias("covariate"), b.alias("bin")) for c, b in bin_of.items()])).alias("x")
    done: list[Subgroup] = []
    growing: list[Subgroup] = [()]
    for _ in range(depth):
        # As many rows as subgroups times bins and levels.
        rows = units.select(subgroup_number(growing + done).alias("subgroup"), "treated", "half", weight.alias("w"), F.col(outcome).alias("y"), entry)
        sums: dict = {}
        for r in rows.groupBy("subgroup", "x").agg(_sums(F.col("w"), F.col("y")).alias("sums")).collect():
            sums.setdefault(r.subgroup, {}).setdefault(r.x.covariate, {})[r.x.bin] = np.array(r.sums)
        next_level = []
        for number, conditions in enumerate(growing, 1):
            tried = _divisions(sums.get(number, {}), cuts)
            best, division = 0.0, None
            for condition, inside, outside in tried:
                if min(*inside[[0, 1, 7, 8]], *outside[[0, 1, 7, 8]]) < least:
                    continue
                (a, va), (b, vb) = _effect(inside), _effect(outside)
                size = 0.0 if a == b else abs(a - b) / math.sqrt(va + vb) if va + vb else math.inf
                if size > best:
                    best, division = size, condition
            if division and math.erfc(best / math.sqrt(2)) * len(tried) < chance:
                next_level += [(*conditions, division), (*conditions, Condition(division.covariate, division.value, False))]
            else:
                done.append(conditions)
        growing = next_level
        if not growing:
            break
    return growing + done


def measured_effects(units: DataFrame, outcome: str, weight: Column) -> DataFrame:
    """``subgroup, effect``: mean outcome of treated units minus the weighted mean of the others, over
    the half that measures; null if either is absent."""
    def mean(arm: Column) -> Column:
        counted = arm & (F.col("half") == "measure")
        return F.try_divide(F.sum(F.when(counted, weight * F.col(outcome))), F.sum(F.when(counted, weight)))

    return units.groupBy("subgroup").agg((mean(F.col("treated")) - mean(~F.col("treated"))).alias("effect"))
