"""Daily rankings and consecutive-day streaks."""

from signalbox.operators.streaks import top_ranked_per_day, day_streaks
from tests.building import day, make_df
from tests.comparing import assert_rows, get_final_plan

SCHEMA = "key string, day date, score bigint"


def test_daily_ranking_uses_dense_rank_and_includes_ties(spark):
    scores = [
        (key, day("2024-01-01"), score) for key, score in zip("abcde", [9, 9, 0, 0, -1])
    ]
    top_ranked = top_ranked_per_day(
        make_df(spark, SCHEMA, [*scores, ("f", None, 99)]), "day", "score", 2
    )
    assert_rows(
        top_ranked.select("key", "day_rank"), [("a", 1), ("b", 1), ("c", 2), ("d", 2)]
    )
    assert "2, Partial" in get_final_plan(top_ranked)


def test_streak_spans_year_boundary_and_ends_at_missing_day(spark):
    days = list(map(day, ["2023-12-30", "2023-12-31", "2024-01-01", "2024-01-03"]))
    df = make_df(spark, SCHEMA, [*(("a", date, 2) for date in days), ("b", days[0], 5)])
    assert_rows(
        day_streaks(df, "key", "day", "score"),
        [
            ("a", days[0], days[2], 3, 6),
            ("a", days[3], days[3], 1, 2),
            ("b", *[days[0]] * 2, 1, 5),
        ],
    )
