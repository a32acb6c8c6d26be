"""Continuously revised slot rankings with a changelog.

Every micro-batch adds its messages to the sums of the open windows (see
``tardy.streaming.windows``), ranks the windows it touched anew, and writes one
revision per touched window under ``changelog/batch_id=<id>``, and the same
revisions as ``key; value`` text lines under ``changelog_text/batch_id=<id>``.
A batch that is run again replaces exactly what its earlier attempt wrote.

The two slot rankings of a window are combined either by union and
regrouping (``merge``) or by a full outer join on the window start (``join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.time import AM_SLOT, PM_SLOT
from tardy.operators.joins import slot_cogroup, slot_merge
from tardy.operators.partials import REASON
from tardy.streaming.jobs import store_of, top_reasons
from tardy.streaming.windows import OpenWindows

# Rankings stay revisable for this many seconds after a window ends.
GRACE_S = 60
VARIANTS = ("merge", "join")


def _entries(ranking, sep: str):
    return F.array_join(
        F.transform(ranking, lambda x: F.concat(x["reason"], F.lit(":"), x["n"].cast("string"), F.lit(" "))), sep
    )


def changelog_value(am, pm, variant: str):
    """Text of one revision, in the historical changelog layouts of each variant."""
    def box(label, ranking):
        return F.when(ranking.isNotNull(), F.concat(F.lit(label + " ("), _entries(ranking, ", "), F.lit(")")))

    if variant == "merge":
        return F.concat(F.coalesce(box(AM_SLOT, am), F.lit("")), F.coalesce(box(PM_SLOT, pm), F.lit("")))

    def nested(label, ranking):
        return F.when(ranking.isNotNull(), F.concat(F.lit(label + " ("), box(label, ranking), F.lit(")")))

    return F.concat_ws(", ", nested(AM_SLOT, am), nested(PM_SLOT, pm))


class RankingChangelog:
    """``foreachBatch`` handler keeping open windows and a ranking changelog under ``store_dir``."""

    def __init__(self, store_dir: str, grain: str, variant: str = "merge"):
        if variant not in VARIANTS:
            raise ValueError(f"variant must be one of {VARIANTS}")
        self.store_dir = store_dir.rstrip("/")
        self.windows = OpenWindows(store_of(store_dir), [(REASON, grain)], GRACE_S, keep_marker=False)
        self.variant = variant

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        touched = self.windows.advance(messages, batch_id).where("touched")
        ranked = top_reasons(touched)
        paired = slot_merge(ranked) if self.variant == "merge" else slot_cogroup(ranked)
        revision = paired.select(
            "window_start",
            "am",
            "pm",
            F.date_format("window_start", "yyyy-MM-dd").alias("key"),
            changelog_value(F.col("am"), F.col("pm"), self.variant).alias("value"),
        )
        path = f"{self.store_dir}/changelog/batch_id={batch_id}"
        revision.coalesce(1).write.mode("overwrite").parquet(path)
        written = messages.sparkSession.read.schema(revision.schema).parquet(path)
        changelog_lines(written).write.mode("overwrite").text(f"{self.store_dir}/changelog_text/batch_id={batch_id}")


def read_changelog(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every revision written: ``batch_id, window_start, am, pm, key, value``."""
    path = f"{store_dir.rstrip('/')}/changelog"
    return spark.read.parquet(path).select("batch_id", "window_start", "am", "pm", "key", "value")


def latest_rankings(changelog: DataFrame) -> DataFrame:
    """Each window's last revision: ``window_start, am, pm``."""
    last = changelog.groupBy("window_start").agg(F.max_by(F.struct("am", "pm"), "batch_id").alias("r"))
    return last.select("window_start", F.col("r")["am"].alias("am"), F.col("r")["pm"].alias("pm"))


def changelog_lines(changelog: DataFrame) -> DataFrame:
    """Changelog revisions as ``key; value`` text lines."""
    return changelog.select(F.concat(F.col("key"), F.lit("; "), F.col("value")).alias("value"))
