"""Chooses the few providers whose quotes keep most of the savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.config import SAVING_TYPE, materialize
from fxsavings.plans.common import Topics, savings_pairs

_MONEY = SAVING_TYPE.simpleString()
_STEPS = f"step int, quote_providerCode string, added_saving {_MONEY}, total_saving {_MONEY}, share double"


def shortlist(pairs: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` providers, each the one that adds most to what those before it save.

    An order saves the largest positive ``savingAmount`` of its quotes from the chosen
    providers.  Ties go to the code that comes first; quotes without a provider don't count.
    Each step reads one row per order, with its best saving per provider, and
    brings one provider to Spark's driver.
    """
    useful = pairs.where(F.col("q_providerCode").isNotNull() & (F.col("savingAmount") > 0))
    best = useful.groupBy("o_partition", "o_offset", "q_providerCode").agg(F.max("savingAmount").alias("saving"))
    offers = best.groupBy("o_partition", "o_offset").agg(F.collect_list(F.struct("saving", "q_providerCode")).alias("offers"))
    offers = materialize(offers.select("offers"))
    possible = offers.agg(F.sum(F.array_max("offers")["saving"])).first()[0]

    chosen, steps, total = [], [], 0
    while len(steps) < k:
        taken = F.filter("offers", lambda o: o["q_providerCode"].isin(chosen))
        saved = F.coalesce(F.array_max(taken)["saving"], F.lit(0).cast(SAVING_TYPE))
        raised = offers.select(saved.alias("saved"), F.explode("offers").alias("offer")).where("offer.saving > saved")
        gains = raised.groupBy("offer.q_providerCode").agg(F.sum(F.col("offer.saving") - F.col("saved")).cast(SAVING_TYPE).alias("gain"))
        top = gains.orderBy(F.desc("gain"), "q_providerCode").first()
        if top is None:
            break
        total += top.gain
        chosen.append(top.q_providerCode)
        steps.append((len(chosen), top.q_providerCode, top.gain, total, float(total / possible)))
    return pairs.sparkSession.createDataFrame(steps, _STEPS)


def provider_shortlist(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` providers worth asking for quotes, with what each adds to the savings."""
    return shortlist(savings_pairs(Topics.load(spark, tables_dir)), k)
