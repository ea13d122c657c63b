"""Run reports: status counts, match rates, stage counts, per-tract counts.

Each report is a DataFrame. Single-row reports combine their inputs by a
union of partial counts and one final sum, never by joining one-row tables.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from geoenrich.functions.replies import is_matched


def percent(matched: Column, total: Column) -> Column:
    """100 * matched / total rounded half up to two decimals; 0 for no rows.

    Whole hundredths are counted in integers, so nothing is rounded twice.
    """
    twice, rest = 2 * total.cast("bigint"), 20_000 * matched.cast("bigint") + total.cast("bigint")
    hundredths = (rest - F.pmod(rest, F.when(total > 0, twice))) / twice
    return F.when(total > 0, F.round(hundredths) / 100).otherwise(F.lit(0.0))


def status_counts(results: DataFrame, status: str = "match_status") -> DataFrame:
    """Rows per non-null status, most frequent first, ties by status."""
    g = results.filter(F.col(status).isNotNull()).groupBy(status).agg(F.count("*").alias("rows"))
    return g.orderBy(F.desc("rows"), F.asc(status))


def match_rate(results: DataFrame, status: str = "match_status") -> DataFrame:
    """One row: matched results, all results and the percentage."""
    g = results.agg(F.count_if(is_matched(F.col(status))).alias("matched"), F.count("*").alias("total"))
    return g.select("matched", "total", percent(F.col("matched"), F.col("total")).alias("percent"))


def observe_match_rate(results: DataFrame, status: str = "match_status") -> tuple[DataFrame, Observation]:
    """``results`` unchanged, with matched and all rows counted as they pass
    through the next action that runs it (for example the write of the
    published table), so the rate costs no second pass over the results.
    Read the counts with ``observed_rate`` after that action."""
    seen = Observation("match_rate")
    counted = results.observe(seen, F.count_if(is_matched(F.col(status))).alias("matched"),
                              F.count(F.lit(1)).alias("total"))
    return counted, seen


def observed_rate(seen: Observation) -> dict[str, float | int]:
    """Matched, total and percent (half up, two decimals; 0 for no rows) of
    an ``observe_match_rate`` observation whose action has run."""
    m = seen.get
    matched, total = int(m.get("matched") or 0), int(m.get("total") or 0)
    pct = (decimal.Decimal(matched * 100) / decimal.Decimal(total)).quantize(
        decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP) if total else decimal.Decimal(0)
    return {"matched": matched, "total": total, "percent": float(pct)}


def match_rate_by(results: DataFrame, by: str, status: str = "match_status") -> DataFrame:
    g = results.groupBy(by).agg(F.count_if(is_matched(F.col(status))).alias("matched"),
                                F.count("*").alias("total"))
    return g.select(by, "matched", "total", percent(F.col("matched"), F.col("total")).alias("percent"))


def combine_counts(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Sum single-row partial counts that each fill some of ``names``."""
    filled = []
    for p in parts:
        filled.append(p.select(*[(F.col(n) if n in p.columns else F.lit(0)).cast("bigint").alias(n)
                                 for n in names]))
    u = filled[0]
    for p in filled[1:]:
        u = u.unionByName(p)
    return u.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def tract_counts(published: DataFrame, corrected: Column) -> DataFrame:
    """Published rows per valid tract code, with the county and how many were
    corrected matches. Invalid or all-zero codes are left out."""
    ok = F.col("fips_11").rlike(r"\A[0-9]{11}\z") & ~F.col("fips_11").rlike(r"\A0+\z")
    rows = published.filter(is_matched(F.col("match_status")) & ok)
    g = rows.groupBy("fips_11").agg(F.count("*").alias("addresses"), F.count_if(corrected).alias("corrected"))
    return g.select("fips_11", F.substring("fips_11", 1, 5).alias("county"), "addresses", "corrected")
