"""In-play win probability for the batting team, and win probability added per player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, sqrt, when

from scorebox.analytics.innings import (
    INNINGS_KEYS,
    add_running_totals,
    get_first_innings_totals,
)
from scorebox.functions import scoring
from scorebox.functions.scoring import (
    BALLS_PER_OVER,
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
)
from scorebox.learning.linear import (
    FIRST_SCORED_SEASON,
    fit_logistic_model,
    load_logistic_model,
)
from scorebox.operators.joins import join_lookup, prune_by_key_ranges
from scorebox.operators.ordering import number_rows
from scorebox.schemas import StarSchema
from scorebox.storage import join_path

SETTING, CHASING = 1, 2


def compute_over_start_states(
    star: StarSchema, inning: int, season_filter: Column
) -> DataFrame:
    """Return the state at the start of each over of one regular innings, for decided matches in the selected seasons.

    ``lead`` is the cumulative runs when setting a total, and the negated runs required when chasing.
    ``won`` indicates whether the batting team, taken as the innings' minimum team id, won the match.
    """
    outcomes = star.match.filter(season_filter).select("match_id", "winner_id").dropna()
    balls = prune_by_key_ranges(star.fact, outcomes.select("match_id"), "match_id")
    overs = (
        balls.filter(col("inning").between(SETTING, inning))
        .groupBy(*INNINGS_KEYS, "over")
        .agg(
            scoring.runs().alias("runs"),
            scoring.wickets().alias("wickets"),
            F.min("batting_team_id").alias("team"),
        )
    )
    match_window = Window.partitionBy("match_id")
    target = F.sum(when(col("inning") == SETTING, col("runs"))).over(match_window) + 1
    batting_team = F.min(when(col("inning") == inning, col("team"))).over(match_window)
    overs = overs.withColumns(
        {"target": target if inning == CHASING else lit(0), "team": batting_team}
    )
    cumulative_window = Window.partitionBy("match_id").orderBy("over")
    states = (
        overs.filter(col("inning") == inning)
        .dropna()
        .select(
            "match_id",
            "over",
            "team",
            (F.sum("runs").over(cumulative_window) - col("runs") - col("target")).alias(
                "lead"
            ),
            (F.sum("wickets").over(cumulative_window) - col("wickets")).alias(
                "wickets_down"
            ),
        )
    )
    return join_lookup(states, outcomes, "match_id").withColumn(
        "won", col("team") == col("winner_id")
    )


def train_win_probability_model(
    star: StarSchema, inning: int, model_dir: str, before: int = FIRST_SCORED_SEASON
) -> None:
    """Fit a logistic model of the batting team's win probability for one of the two regular innings."""
    states = compute_over_start_states(star, inning, col("season") < before)
    fit_logistic_model(
        states,
        _build_over_features(inning),
        col("won"),
        _get_model_path(model_dir, inning),
    )


def predict_chase_probabilities(
    star: StarSchema, model_dir: str, since: int = FIRST_SCORED_SEASON
) -> DataFrame:
    """Return the chasing team's ``win_probability`` at the start of each over, and whether it ``won``."""
    probability = load_logistic_model(_get_model_path(model_dir, CHASING))(
        _build_over_features(CHASING)
    )
    states = compute_over_start_states(
        star, CHASING, col("season") >= since
    ).withColumn("runs_needed", -col("lead"))
    return states.select(
        "match_id",
        "over",
        "runs_needed",
        "wickets_down",
        "won",
        probability.alias("win_probability"),
    )


def compute_win_probability_added(star: StarSchema, model_dir: str) -> DataFrame:
    """Return regular-innings balls of known matches with ``swing``, the change in the batting team's win probability."""
    targets = get_first_innings_totals(star.fact).select(
        "match_id", (col("runs") + 1).alias("target")
    )
    targets = targets.join(star.match, "match_id", "left_semi")
    balls = join_lookup(
        add_running_totals(star.fact.filter(col("inning").isin(SETTING, CHASING))),
        targets,
        "match_id",
    )

    def count_balls_bowled(ball: Column) -> Column:
        return col("over") * float(BALLS_PER_OVER) + least(ball, lit(BALLS_PER_OVER))

    def compute_swing(inning: int) -> Column:
        predict = load_logistic_model(_get_model_path(model_dir, inning))
        lead = col("runs_after") - (col("target") if inning == CHASING else 0)
        wickets_down = col("wickets_after")
        previous_state = (
            count_balls_bowled(col("ball") - 1),
            lead - col("total_runs"),
            wickets_down - col("is_wicket").cast("int"),
        )
        return predict(
            _build_features(inning, count_balls_bowled(col("ball")), lead, wickets_down)
        ) - predict(_build_features(inning, *previous_state))

    return balls.withColumn(
        "swing",
        when(col("inning") == SETTING, compute_swing(SETTING)).otherwise(
            compute_swing(CHASING)
        ),
    )


def compute_player_impacts(star: StarSchema, model_dir: str) -> DataFrame:
    """Rank known players by ``win_impact``, their total win probability added.

    Each ball's swing is credited to the batter and debited from the bowler. Only balls where both players are
    known are included, so the impacts sum to zero.
    """
    balls = compute_win_probability_added(star, model_dir)
    for role in ("batsman_id", "bowler_id"):
        known_players = star.player.select(col("player_id").alias(role))
        balls = join_lookup(
            balls, known_players, role, "left_semi", skewed_like=star.fact
        )
    player_swings = balls.unpivot(
        "swing", ["batsman_id", "bowler_id"], "role", "player_id"
    )
    is_batter = col("role") == "batsman_id"
    totals = player_swings.groupBy("player_id").agg(
        count_if(is_batter).alias("balls_faced"),
        count_if(~is_batter).alias("balls_bowled"),
        F.sum(when(is_batter, col("swing")).otherwise(0)).alias("batting_impact"),
        F.sum(when(is_batter, 0).otherwise(-col("swing"))).alias("bowling_impact"),
    )
    players = star.player.join(totals, "player_id")
    players = players.withColumn(
        "win_impact", col("batting_impact") + col("bowling_impact")
    )
    ranked = number_rows(
        players.withColumn("behind", -col("win_impact")),
        "place",
        ["behind", "player_id"],
    )
    return ranked.select("place", *players.columns)


def _build_over_features(inning: int) -> list[Column]:
    return _build_features(
        inning, col("over") * float(BALLS_PER_OVER), col("lead"), col("wickets_down")
    )


def _build_features(
    inning: int, balls_bowled: Column, lead: Column, wickets_down: Column
) -> list[Column]:
    """Build features from the lead and the remaining balls and wickets, scaled by the remaining uncertainty.

    The standard deviation of total runs grows with the square root of the number of balls, and each lost wicket
    lowers the expected runs per ball.
    """
    balls_per_innings = BALLS_PER_OVER * OVERS_PER_INNINGS
    balls_left = least(
        greatest(balls_per_innings - balls_bowled, lit(0)), lit(balls_per_innings)
    )
    scale = sqrt(balls_left + (balls_per_innings if inning == SETTING else 1))
    wicket_fraction = least(wickets_down / WICKETS_PER_INNINGS, lit(1))
    return [
        lead / scale,
        balls_left / scale,
        balls_left * wicket_fraction / scale,
        balls_left * wicket_fraction * wicket_fraction / scale,
    ]


def _get_model_path(model_dir: str, inning: int) -> str:
    return join_path(model_dir, f"inning{inning}")
