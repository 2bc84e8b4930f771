"""Exact set-similarity self-join (Jaccard) by prefix filtering.

Input rows are ``(id, tokens)`` where ``tokens`` is an array of distinct 64-bit
token hashes. The join returns every pair of ids whose Jaccard similarity is at
least ``threshold``; it is exact, with no sampling and no cap on candidates.

Plan, all DataFrame operations:

1. Identical sets are collapsed to one representative set, keyed by a 96-bit
   signature (two independent hashes of the sorted tokens plus the size). Pairs
   inside a group of identical sets have similarity 1 and are expanded at the
   end, so a template sent to millions of mailboxes never enters the candidate
   step.
2. Tokens are ranked by their global frequency over the distinct sets (a grouped
   count, combined map-side), rarest first. Two sets with Jaccard >= t must share a
   token among the first ``n - ceil(t * n) + 1`` tokens of each in that order
   (the prefix-filtering principle), so only prefix tokens are joined.
3. Candidate pairs come from an equi-join on prefix tokens, filtered by the
   length bound ``t * |larger| <= |smaller|`` and de-duplicated.
4. Each candidate is verified with the exact intersection size of both arrays.

The signed sets and the representatives are checkpointed to the session's
checkpoint folder, so the (expensive) plan that produced them runs once and the
representatives are aggregated once.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrisk.session import checkpointed


def _fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    return Fraction(threshold).limit_denominator(1000)


def set_signature(tokens) -> F.Column:
    """A 96-bit signature of a token array, independent of its order."""
    s = F.array_sort(tokens)
    return F.struct(F.xxhash64(s).alias("h1"), F.hash(s).alias("h2"), F.size(s).alias("n"))


def similar_pairs(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(id_a, id_b, similarity)`` for every pair with id_a < id_b and Jaccard >= threshold.

    ``sets`` has columns ``id`` (bigint) and ``tokens`` (array<bigint>, distinct
    values, non-empty).
    """
    t = _fraction(threshold)
    num, den = t.numerator, t.denominator

    # Written once: every later step reads these rows, not the plan that made them.
    members = checkpointed(sets.select("id", set_signature(F.col("tokens")).alias("sig"), "tokens"))
    # One representative per group of identical sets: the smallest id. Four later
    # steps read it, so it is written once rather than re-aggregated by each.
    reps = checkpointed(members.groupBy("sig").agg(F.min(F.struct("id", "tokens")).alias("r")).select(
        "sig", F.col("r.id").alias("rep"), F.col("r.tokens").alias("tokens"),
        F.col("sig.n").alias("n")))

    tokens = reps.select("rep", "n", F.explode("tokens").alias("token"))
    freq = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    # Prefix length for Jaccard t: n - ceil(t * n) + 1, in integer arithmetic.
    prefix_len = F.col("n") - F.floor((F.col("n") * num + den - 1) / den).cast("int") + 1
    ranked = tokens.join(freq, "token").groupBy("rep", "n").agg(
        F.array_sort(F.collect_list(F.struct("df", "token"))).alias("ordered"))
    prefixes = ranked.select(
        "rep", "n", F.explode(F.slice("ordered", 1, prefix_len)).alias("p")).select(
        "rep", "n", F.col("p.token").alias("token"))

    a, b = prefixes.alias("a"), prefixes.alias("b")
    lo, hi = F.least(F.col("a.n"), F.col("b.n")), F.greatest(F.col("a.n"), F.col("b.n"))
    candidates = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.rep") < F.col("b.rep"))
                        & (hi * num <= lo * den)) \
        .select(F.col("a.rep").alias("rep_a"), F.col("b.rep").alias("rep_b")).dropDuplicates()

    ta = reps.select(F.col("rep").alias("rep_a"), F.col("tokens").alias("ta"))
    tb = reps.select(F.col("rep").alias("rep_b"), F.col("tokens").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size("ta") + F.size("tb") - inter
    verified = candidates.join(ta, "rep_a").join(tb, "rep_b") \
        .select("rep_a", "rep_b", inter.alias("inter"), union.alias("union")) \
        .where(F.col("inter") * den >= F.col("union") * num) \
        .select("rep_a", "rep_b", (F.col("inter") / F.col("union")).alias("similarity"))

    # Expand representatives to their members.
    group = members.join(reps.select("sig", "rep"), "sig").select("id", "rep")
    ga = group.select(F.col("id").alias("x"), F.col("rep").alias("rep_a"))
    gb = group.select(F.col("id").alias("y"), F.col("rep").alias("rep_b"))
    across = verified.join(ga, "rep_a").join(gb, "rep_b").select("x", "y", "similarity")
    g1, g2 = group.alias("g1"), group.alias("g2")
    within = g1.join(g2, (F.col("g1.rep") == F.col("g2.rep")) & (F.col("g1.id") < F.col("g2.id"))) \
        .select(F.col("g1.id").alias("x"), F.col("g2.id").alias("y"), F.lit(1.0).alias("similarity"))
    pairs = across.unionByName(within)
    return pairs.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")
