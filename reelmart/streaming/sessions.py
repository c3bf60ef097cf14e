"""Sessionization of user events by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.scaling.spreading import repartition_by_key
from reelmart.sources.bucketed import collect_buckets, day_bucket_sql, explode_days_sql
from reelmart.sources.scratch import ScratchTable
from reelmart.sources.stored import with_tombstones
from reelmart.streaming.job import StreamJob


class UserSessionsJob(StreamJob):
    """Maintain user sessions that arbitrarily late events can still extend or merge.

    Spark's session windows require a watermark and send all of a user's events to one task. This
    job buckets time into slots of ``max_gap_seconds``, so a user's events in one slot always share
    a session. Events are pre-aggregated by slot and movie, and only aggregates and sessions are
    sorted. A session is stored under every day it spans, so a batch can look it up by its own days.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, max_gap_seconds: int = 1_800
    ):
        super().__init__(spark, output_dir)
        self.pause = max_gap_seconds
        self._slot = f"floor(start_sec / {max_gap_seconds}) AS slot"
        self.slots = self.state("movies_by_slot", day_bucket_sql("start_sec"))
        self.sessions = self.state("sessions", "day", ["user_id", "start_sec", "day"])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        slot = F.expr(f"floor(event_sec / {self.pause}) AS slot")
        by_movie_df = batch_df.groupBy("user_id", slot, "movie_id").agg(
            F.expr("min(event_sec) AS start_sec"),
            F.expr("max(event_sec) AS end_sec"),
            F.expr("count_if(is_rating) AS ratings"),
            F.expr("count_if(NOT is_rating) AS tags"),
        )
        self.slots.append(by_movie_df, label)
        new_slots_df = self.slots.written(label)
        intervals_df = new_slots_df.drop("movie_id").selectExpr("*", "true AS is_new")
        if self.sessions.exists(before=label):
            lookup_days_expr = explode_days_sql(
                f"start_sec - {self.pause}", f"end_sec + {self.pause}"
            )
            user_days_df = new_slots_df.selectExpr(
                "user_id", f"{lookup_days_expr} AS day"
            )
            existing_df = self.sessions.read_buckets(
                collect_buckets(user_days_df, "day"), before=label
            )
            candidates_df = existing_df.join(
                user_days_df.distinct(), user_days_df.columns, "semi"
            ).drop("movies", "day")
            intervals_df = intervals_df.unionByName(
                candidates_df.distinct().selectExpr("*", self._slot, "false AS is_new")
            )

        by_slot_df = (
            repartition_by_key(intervals_df, "user_id")
            .groupBy("user_id", "slot", "is_new")
            .agg(*_session_agg_exprs())
        )
        staged_changes = ScratchTable(
            self._in_changed_sessions(by_slot_df.drop("slot"))
        )
        session_days_expr = explode_days_sql("start_sec", "end_sec")
        slots_df = self.slots.read_buckets(
            collect_buckets(staged_changes.rows, session_days_expr)
        )
        sessions_df = self._summed(staged_changes.rows, slots_df)
        # If an existing session now starts earlier, its old key must be deleted.
        superseded_df = staged_changes.rows.filter(
            "NOT is_new AND start_sec != session"
        )
        upserts_df, deletes_df = (
            df.selectExpr("*", f"{session_days_expr} AS day")
            for df in (sessions_df, superseded_df)
        )
        self.sessions.upsert(
            with_tombstones(upserts_df, deletes_df.select(self.sessions.key)), label
        )
        staged_changes.discard()

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .filter(f"day = {day_bucket_sql('start_sec')}")
            .drop("day")
        )

    def _in_changed_sessions(self, intervals_df: DataFrame) -> DataFrame:
        """Return the intervals of sessions with new data, with ``session`` set to the session start."""
        user_window = Window.partitionBy("user_id").orderBy("start_sec", "is_new")
        prev_max_end = F.max("end_sec").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = F.expr(
            f"if(start_sec - reached <= {self.pause}, NULL, start_sec)"
        )
        return (
            intervals_df.withColumn("reached", prev_max_end)
            .withColumn("session", F.max(session_start).over(user_window))
            .withColumn(
                "changed",
                F.max("is_new").over(Window.partitionBy("user_id", "session")),
            )
            .filter("changed")
            .drop("reached", "changed")
        )

    def _summed(self, intervals_df: DataFrame, slots_df: DataFrame) -> DataFrame:
        """Aggregate intervals into sessions, counting distinct movies across each session's slots."""
        movies_df = slots_df.select("user_id", "start_sec", "movie_id")
        union_df = repartition_by_key(
            intervals_df.drop("is_new").unionByName(
                movies_df, allowMissingColumns=True
            ),
            "user_id",
        )
        user_window = Window.partitionBy("user_id").orderBy("slot")
        session_bounds = {
            "session": F.max("session").over(user_window),
            "until": F.max("end_sec").over(user_window),
        }
        return (
            union_df.selectExpr("*", self._slot)
            .withColumns(session_bounds)
            .filter("start_sec <= until")
            .groupBy("user_id", "session")
            .agg(*_session_agg_exprs(), F.expr("count(DISTINCT movie_id) AS movies"))
            .drop("session")
        )


def _session_agg_exprs() -> list[Column]:
    return [
        F.expr("min(start_sec) AS start_sec"),
        F.expr("max(end_sec) AS end_sec"),
        F.expr("sum(ratings) AS ratings"),
        F.expr("sum(tags) AS tags"),
    ]
