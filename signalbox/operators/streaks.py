"""Daily top-N rankings and streaks of consecutive days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ranked_per_day(
    scores: DataFrame, day_col: str, score_col: str, max_rank: int
) -> DataFrame:
    """Return the rows with each day's top ``max_rank`` distinct scores, adding ``day_rank``.

    Ties are kept and rows with a null day are dropped. Spark applies the rank limit in each task
    before the shuffle, so only candidate rows reach a day's window partition.
    """
    rank_window = Window.partitionBy(day_col).orderBy(F.desc(score_col))
    return (
        scores.filter(F.col(day_col).isNotNull())
        .withColumn("day_rank", F.dense_rank().over(rank_window))
        .filter(F.col("day_rank") <= max_rank)
    )


def day_streaks(df: DataFrame, key: str, day_col: str, score_col: str) -> DataFrame:
    """Find consecutive-day streaks per key: ``first_day``, ``last_day``, ``n_days``, ``total``.

    ``df`` must have at most one row per key and day, so the date range bounds each window
    partition. Uses gaps-and-islands: day number minus row number is constant within a streak and
    serves as its ID.
    """
    streak_id = F.unix_date(day_col) - F.row_number().over(
        Window.partitionBy(key).orderBy(day_col)
    )
    return (
        df.withColumn("run", streak_id)
        .groupBy(key, "run")
        .agg(
            F.min(day_col).alias("first_day"),
            F.max(day_col).alias("last_day"),
            F.count("*").alias("n_days"),
            F.sum(score_col).alias("total"),
        )
        .drop("run")
    )
