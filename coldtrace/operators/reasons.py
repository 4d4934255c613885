"""Why the isolation forest finds a reading unusual: how its score changes feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldtrace.operators.forest import raw_score_of
from coldtrace.schema import FEATURES, KEY, ROW_ID, TS


def alert_reasons(spark: SparkSession, nodes: DataFrame, scored: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Each flagged reading once per feature, the one that makes it most unusual first.

    ``contribution`` is how much more normal the reading would score if only this feature were at its
    series mean, which is 0 after scaling. Copies of a reading count once.
    """
    flagged = scored.filter("flag_isolation_forest = 1").dropDuplicates([ROW_ID])
    rows = flagged.withColumn("feature", F.explode(F.array(*map(F.lit, features))))
    changed = raw_score_of(spark, nodes, [F.when(F.col("feature") == f, 0.0).otherwise(F.col(f)) for f in features])
    own = F.coalesce(*[F.when(F.col("feature") == f, F.col(f)) for f in features])
    rows = rows.select(ROW_ID, KEY, TS, "score", "feature", own.alias("scaled_value"), (changed - F.col("raw_score")).alias("contribution"))
    strongest = Window.partitionBy(ROW_ID).orderBy(F.desc("contribution"), "feature")
    return rows.withColumn("reason_rank", F.row_number().over(strongest))
