"""Incremental count and mean aggregations by movie, genre, month and week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import SECONDS_PER_DAY, month_key, utc_date
from reelmart.functions.numeric import isin_integers
from reelmart.functions.text import UNKNOWN_GENRE
from reelmart.operators import activity
from reelmart.operators.catalog import get_primary_genres
from reelmart.scaling.ranking import top_per_group
from reelmart.scaling.spreading import repartition_by_key
from reelmart.schemas import FACT_KEY
from reelmart.sources.bucketed import collect_buckets, hash_bucket_sql
from reelmart.streaming.job import RATING_INPUTS, StreamJob, upsert_totals

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

_RATING_MERGE_EXPRS = (
    "sum(ratings) AS ratings",
    "sum(scored) AS scored",
    "sum(stars) AS stars",
)
_MEAN_RATING_EXPR = "try_divide(stars, scored) AS mean_rating"


class MonthlyFactJob(StreamJob):
    """Maintain the monthly fact table, aggregating in the state store and upserting changed rows."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.fact = self.table("fact_movie_month", FACT_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return activity.build_monthly_fact(stream_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self.fact.holds(label):
            # Spark commits a batch's state only when its rows are consumed, so use a no-op write.
            batch_df.write.format("noop").mode("append").save()
        self.fact.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.fact.read()


class GenreActivityJob(StreamJob):
    """Aggregate daily ratings by primary genre.

    Each batch is pre-aggregated to one row per movie and day before joining the catalog, so popular
    movies do not skew the join.
    """

    inputs = RATING_INPUTS

    def __init__(self, spark: SparkSession, output_dir: str, movies: DataFrame):
        super().__init__(spark, output_dir)
        self.genres = get_primary_genres(movies).selectExpr("*", "true AS listed")
        key_cols = ["event_date", "in_catalog", "primary_genre"]
        self.days = self.state("genre_days", "unix_date(event_date)", key_cols)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        sums_df = (
            _aggregate_ratings(
                batch_df.withColumn("event_date", utc_date("event_sec")),
                "event_date",
                "movie_id",
            )
            .join(self.genres, "movie_id", "left")
            .groupBy(
                "event_date",
                F.expr("listed IS NOT NULL AS in_catalog"),
                F.expr(
                    f"if(listed, primary_genre, '{UNKNOWN_GENRE}') AS primary_genre"
                ),
            )
            .agg(*map(F.expr, _RATING_MERGE_EXPRS))
        )
        upsert_totals(self.days, sums_df, label)

    def result(self) -> DataFrame:
        return self.days.read().selectExpr(*self.days.key, "ratings", _MEAN_RATING_EXPR)


class MonthCloseJob(StreamJob):
    """Maintain each month's closing and restated metrics, plus a feed of late-arriving ratings.

    Lateness is derived from each row's event and arrival times, independent of batch boundaries.
    """

    inputs = RATING_INPUTS

    def __init__(self, spark: SparkSession, output_dir: str, grace_days: int = 3):
        super().__init__(spark, output_dir)
        self.grace_seconds = grace_days * SECONDS_PER_DAY
        self.months = self.state("month_figures", "month_key", ["month_key"])
        self.late_feed = self.table("late_ratings")
        self.restated = self.state(
            "restated_movies", hash_bucket_sql("month_key", "movie_id")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        open_month = month_key(f"landed_sec - {self.grace_seconds}")
        with_month_df = stream_df.withColumn("month_key", month_key("event_sec"))
        return with_month_df.withColumn("late", open_month > F.col("month_key"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.late_feed.append(batch_df.filter("late").drop("late"), label)
        late_df = self.late_feed.written(label)
        restated_df = late_df.select("month_key", "movie_id").distinct()
        if self.restated.exists(before=label):
            restated_df = restated_df.join(
                self.restated.read_near(late_df, label), restated_df.columns, "anti"
            )
        self.restated.append(restated_df, label)
        sums_df = batch_df.groupBy("month_key").agg(
            F.expr("count_if(NOT late) AS on_time_rows"),
            F.expr("count_if(late) AS late_rows"),
            F.expr("sum(rating) FILTER (WHERE NOT late) AS closing_stars"),
            F.expr("count(rating) FILTER (WHERE NOT late) AS closing_scored"),
            F.expr("sum(rating) AS stars"),
            F.expr("count(rating) AS scored"),
        )
        by_month = self.restated.written(label).groupBy("month_key")
        restated_counts_df = by_month.agg(F.expr("count(*) AS restated_movies"))
        upsert_totals(
            self.months,
            sums_df.join(restated_counts_df, "month_key", "left").fillna(0),
            label,
        )

    def result(self) -> DataFrame:
        return self.months.read().selectExpr(
            "month_key",
            "on_time_rows",
            "late_rows",
            "restated_movies",
            "try_divide(closing_stars, closing_scored) AS closing_mean",
            "try_divide(stars, scored) AS final_mean",
        )


class TrendingMoviesJob(StreamJob):
    """Rank the most rated movies in multi-week windows that slide by one week.

    Each batch's ratings are aggregated by week and stored once, rather than once per overlapping
    window. Only the windows containing one of the batch's weeks are re-ranked.
    """

    inputs = RATING_INPUTS

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window_weeks: int = 4,
        top_n: int = 5,
    ):
        super().__init__(spark, output_dir)
        self.weeks = window_weeks
        self.places = top_n
        self.weekly = self.state("weekly_ratings", "week")
        self.charts = self.table("trending_movies", ["window_start_sec"])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with_week_df = batch_df.withColumn(
            "week", F.expr(f"floor(event_sec / {SECONDS_PER_WEEK})")
        )
        self.weekly.append(_aggregate_ratings(with_week_df, "week", "movie_id"), label)
        batch_weeks = collect_buckets(self.weekly.written(label), "week")
        window_starts = {
            week - offset for week in batch_weeks for offset in range(self.weeks)
        }
        required_weeks = {
            start + offset for start in window_starts for offset in range(self.weeks)
        }
        window_totals_df = (
            repartition_by_key(
                self.weekly.read_buckets(required_weeks), "movie_id", growth=self.weeks
            )
            .withColumn(
                "first_week",
                F.expr(f"explode(sequence(week - {self.weeks - 1}, week))"),
            )
            .filter(isin_integers("first_week", window_starts))
            .groupBy(
                F.expr(f"first_week * {SECONDS_PER_WEEK} AS window_start_sec"),
                "movie_id",
            )
            .agg(*map(F.expr, _RATING_MERGE_EXPRS))
        )
        order_cols = [F.desc("ratings"), "movie_id"]
        top_movies_df = top_per_group(
            window_totals_df, ["window_start_sec"], order_cols, self.places
        )
        columns = [
            "window_start_sec",
            "place",
            "movie_id",
            "ratings",
            _MEAN_RATING_EXPR,
        ]
        self.charts.upsert(top_movies_df.selectExpr(*columns), label)

    def result(self) -> DataFrame:
        return self.charts.read()


def _aggregate_ratings(ratings_df: DataFrame, *group_cols: str) -> DataFrame:
    return ratings_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS ratings"),
        F.expr("count(rating) AS scored"),
        F.expr("sum(rating) AS stars"),
    )
