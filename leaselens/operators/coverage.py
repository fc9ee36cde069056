"""Which few reject rules flag most late contracts: a ranking in which every contract counts once.

The next rule is always the one that adds most, so each choice depends on all before it.  Two facts keep the passes few
and small.  Contracts with the same rules behave alike, so they are counted once per set of rules.  And what a rule adds
can only shrink as others are ranked before it, so one pass over the few strongest rules settles every place down to where
a rule outside them could come next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leaselens.session import cut_lineage

#: Rules compared in one pass.  A pass brings at most 2 ** FRONT counts to the driver.
FRONT = 10


def _by_rule(profiles: DataFrame) -> DataFrame:
    """Late and punctual contracts that each rule flags."""
    return profiles.select(F.explode("rules").alias("rule"), "late", "punctual").groupBy("rule").agg(
        F.sum("late").alias("late"), F.sum("punctual").alias("punctual"))


def _settled(left: DataFrame, front: list[Row]) -> list[tuple[str, int, int]]:
    """The next places of the ranking, as far as the rules of ``front`` decide them: rule, late and punctual contracts added.

    ``front`` holds the strongest rules in order; one beyond ``FRONT`` only tells how much any other rule can add.
    """
    rules, beyond = [r.rule for r in front[:FRONT]], front[FRONT].late if len(front) > FRONT else 0
    flags = sum((F.array_contains("rules", rule).cast("int") * (1 << i) for i, rule in enumerate(rules)), F.lit(0))
    groups = left.groupBy(flags.alias("flags")).agg(F.sum("late").alias("late"), F.sum("punctual").alias("punctual")).collect()
    places: list[tuple[str, int, int]] = []
    while True:
        added = [(-sum(g.late for g in groups if g.flags >> i & 1), sum(g.punctual for g in groups if g.flags >> i & 1), rule, i)
                 for i, rule in enumerate(rules)]
        late, punctual, rule, i = min(added)
        if not late or (places and -late <= beyond):
            return places
        places.append((rule, -late, punctual))
        groups = [g for g in groups if not g.flags >> i & 1]


def rank_rules(contracts: DataFrame) -> DataFrame:
    """Rank rules by the late contracts they add to those flagged by the rules before them.

    ``contracts`` has one row per contract with ``late`` (boolean) and ``rules`` (an array of texts, NULL or empty for none).
    Ties go to the rule that adds fewer punctual contracts, then to the smaller text.  Rules that add no late contract are left out.
    """
    rules = F.array_sort(F.array_distinct(F.coalesce("rules", F.array().cast("array<string>"))))
    profiles = cut_lineage(contracts.groupBy(rules.alias("rules")).agg(F.count_if("late").alias("late"), F.count_if(~F.col("late")).alias("punctual")))
    places: list[tuple[str, int, int]] = []
    while True:
        left = profiles.where(~F.arrays_overlap("rules", F.array(*[F.lit(p[0]) for p in places]))) if places else profiles
        front = _by_rule(left).where("late > 0").orderBy(F.desc("late"), "punctual", "rule").limit(FRONT + 1).collect()
        if not front:
            break
        places += _settled(left, front)
    flagged = 0
    rows = []
    for rank, (rule, late, punctual) in enumerate(places, 1):
        flagged += late
        rows.append((rank, rule, late, punctual, flagged))
    ranking = contracts.sparkSession.createDataFrame(rows, "rank int, rule string, new_late long, new_punctual long, flagged long")
    total = profiles.agg(F.sum("late")).scalar()
    return ranking.join(_by_rule(profiles), "rule").select(
        "rank", "rule", (F.col("late") + F.col("punctual")).alias("contracts"), "new_late", "new_punctual", (F.col("flagged") / total).alias("late_share"))
