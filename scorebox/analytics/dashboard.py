"""The five dashboard panels, computed for any :class:`~scorebox.analytics.scope.Scope`.

Deliveries are aggregated by id before names are joined, which avoids join skew even if one player has a third
of all deliveries. Rankings sort on the rounded value shown to the user and break ties by name.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    grouping,
    lit,
    when,
)

from scorebox.analytics.scope import ALL, ALL_SEASONS, Scope
from scorebox.functions import scoring
from scorebox.functions.arithmetic import rounded_ratio
from scorebox.operators.frames import named, union_by_name
from scorebox.operators.joins import (
    join_lookup,
    prune_by_key_ranges,
    aggregate_with_lookup,
)
from scorebox.operators.ranking import top_n_per_group, with_rank
from scorebox.schemas import StarSchema
from scorebox.storage import materialize

KPI_METRICS = ("matches", "runs", "wickets", "sixes")
_PLAYER_ID_COLUMNS = ("batsman_id", "bowler_id")


def seasons(match: DataFrame) -> DataFrame:
    """Return the available seasons as ``(season, place)``, ranked oldest first."""
    return with_rank(match.select("season").dropna().distinct(), ["season"])


def compute_match_totals(
    match: DataFrame, fact: DataFrame, scope: Scope = ALL_SEASONS
) -> DataFrame:
    """Return every match in scope with its total ``balls``, ``runs``, ``wickets`` and ``sixes``.

    All four are null for a match with no deliveries. ``runs`` is also null if all its run values are null.
    """
    matches = scope.matches(match)
    deliveries = _filter_by_scope(fact, match, scope)
    totals = (
        _get_role_subtotals(deliveries)
        .groupBy("match_id")
        .agg(*named(_build_sum_exprs("balls", "runs", "wickets", "sixes")))
    )
    return matches.join(totals, "match_id", "left")


def kpis(match: DataFrame, fact: DataFrame, scope: Scope = ALL_SEASONS) -> DataFrame:
    """Compute the headline KPIs. Matches with no deliveries are counted, and metrics with no data default to 0."""
    matches = scope.matches(match).select("match_id", *scope.keys)
    delivery_totals = aggregate_with_lookup(
        _get_role_subtotals(fact),
        matches,
        "match_id",
        scope.keys,
        _build_sum_exprs("runs", "wickets", "sixes"),
    )
    match_counts = matches.groupBy(*scope.keys).agg(count("*").alias("matches"))
    subtotals = scope.with_requested(
        scope.spread(union_by_name([delivery_totals, match_counts]))
    )
    return subtotals.groupBy("scope").agg(
        *(coalesce(F.sum(metric), lit(0)).alias(metric) for metric in KPI_METRICS)
    )


def compute_batter_runs(star: StarSchema, scope: Scope = ALL_SEASONS) -> DataFrame:
    """Sum ``runs`` off the bat by player name. The total is null if all values are null."""
    return _aggregate_by_player_name(
        star, scope, "batsman_id", "off_bat"
    ).withColumnRenamed("off_bat", "runs")


def top_run_scorers(
    star: StarSchema, scope: Scope = ALL_SEASONS, limit: int = 10
) -> DataFrame:
    """Return the top player names by runs. Null totals rank first to make missing data visible."""
    order_by = [desc_nulls_first("runs"), "player_name"]
    return top_n_per_group(
        compute_batter_runs(star, scope), order_by, limit, ["scope"]
    ).select("scope", "place", "player_name", "runs")


def compute_bowler_economies(star: StarSchema, scope: Scope = ALL_SEASONS) -> DataFrame:
    """Compute ``balls``, ``runs`` and ``economy`` (all runs conceded per six deliveries) by player name."""
    totals = _aggregate_by_player_name(star, scope, "bowler_id", "balls", "runs")
    return totals.withColumn(
        "economy", rounded_ratio(col("runs") * scoring.BALLS_PER_OVER, col("balls"), 2)
    )


def get_qualified_bowlers(
    star: StarSchema,
    scope: Scope = ALL_SEASONS,
    min_balls: int = 500,
    min_season_balls: int = 120,
) -> DataFrame:
    """Filter :func:`compute_bowler_economies` to bowlers who meet the scope's minimum ball count."""
    threshold = when(col("scope") == ALL, min_balls).otherwise(min_season_balls)
    return compute_bowler_economies(star, scope).filter(col("balls") >= threshold)


def bowling_economy(
    star: StarSchema,
    scope: Scope = ALL_SEASONS,
    limit: int = 10,
    min_balls: int = 500,
    min_season_balls: int = 120,
) -> DataFrame:
    """Return the bowlers from :func:`get_qualified_bowlers` with the lowest economy rates."""
    qualified = get_qualified_bowlers(star, scope, min_balls, min_season_balls)
    top_bowlers = top_n_per_group(
        qualified, [asc_nulls_last("economy"), "player_name"], limit, ["scope"]
    )
    return top_bowlers.select("scope", "place", "player_name", "economy", "balls")


def compute_team_records(star: StarSchema, scope: Scope = ALL_SEASONS) -> DataFrame:
    """Count ``games`` and ``wins`` for each known team. A match with no winner counts as a game for both teams."""
    team_roles = scope.matches(star.match).unpivot(
        scope.keys, ["team1_id", "team2_id", "winner_id"], "role", "team_id"
    )
    is_winner = col("role") == "winner_id"
    records = (
        scope.spread(team_roles)
        .groupBy("scope", "team_id")
        .agg(count_if(~is_winner).alias("games"), count_if(is_winner).alias("wins"))
    )
    return join_lookup(records, star.team, "team_id")


def team_win_pct(
    star: StarSchema, scope: Scope = ALL_SEASONS, min_games: int = 5
) -> DataFrame:
    """Rank teams with at least ``min_games`` games by win percentage."""
    qualified = compute_team_records(star, scope).filter(col("games") >= min_games)
    win_rates = qualified.withColumn(
        "win_pct", rounded_ratio(col("wins") * 100, col("games"), 1)
    )
    ranked = with_rank(
        win_rates, [desc_nulls_first("win_pct"), "team_name", "team_id"], ["scope"]
    )
    return ranked.select("scope", "place", "team_name", "win_pct", "games")


def compute_venue_averages(star: StarSchema, scope: Scope = ALL_SEASONS) -> DataFrame:
    """Compute ``matches`` and ``avg_runs`` (in whole runs) by venue name, excluding matches with no deliveries."""
    played_matches = compute_match_totals(star.match, star.fact, scope).dropna(
        subset="balls"
    )
    agg_exprs = {"matches": count("*"), "scored": count("runs"), "runs": F.sum("runs")}
    venue_names = star.venue.select("venue_id", "venue_name")
    venue_totals = aggregate_with_lookup(
        scope.spread(played_matches),
        venue_names,
        "venue_id",
        ["scope", "venue_name"],
        agg_exprs,
    )
    avg_runs = rounded_ratio(col("runs"), col("scored"), 0)
    return venue_totals.select(
        "scope", "venue_name", "matches", avg_runs.alias("avg_runs")
    )


def venue_scoring(
    star: StarSchema, scope: Scope = ALL_SEASONS, limit: int = 12, min_matches: int = 5
) -> DataFrame:
    """Return the top venues by average runs, among those with at least ``min_matches`` matches."""
    qualified = compute_venue_averages(star, scope).filter(
        col("matches") >= min_matches
    )
    top_venues = top_n_per_group(
        qualified, [desc_nulls_first("avg_runs"), "venue_name"], limit, ["scope"]
    )
    return top_venues.select("scope", "place", "venue_name", "avg_runs")


def build_panels(star: StarSchema, scope: Scope) -> DataFrame:
    """Build all five panels with a common schema: ``(scope, panel, place, label, value, sample_size)``.

    The fact table is scanned once, pruned if a single season is requested. All panels reuse its
    materialized subtotals.
    """
    star = replace(
        star, fact=materialize(compute_ball_subtotals(star, scope), "subtotals")
    )
    kpi_rows = kpis(star.match, star.fact, scope).unpivot(
        "scope", list(KPI_METRICS), "card", "figure"
    )
    kpi_rows = kpi_rows.withColumn(
        "place", array_position(lit(list(KPI_METRICS)), col("card")).cast("int")
    )
    return union_by_name(
        [
            _format_panel("kpis", kpi_rows, "card", "figure"),
            _format_panel(
                "top_run_scorers", top_run_scorers(star, scope), "player_name", "runs"
            ),
            _format_panel(
                "bowling_economy",
                bowling_economy(star, scope),
                "player_name",
                "economy",
                "balls",
            ),
            _format_panel(
                "team_win_pct",
                team_win_pct(star, scope),
                "team_name",
                "win_pct",
                "games",
            ),
            _format_panel(
                "venue_scoring", venue_scoring(star, scope), "venue_name", "avg_runs"
            ),
        ]
    )


def build_season_panel(match: DataFrame) -> DataFrame:
    """Format :func:`seasons` as a panel. The result is independent of scope."""
    season_rows = seasons(match).withColumns(
        {"scope": lit(ALL), "year": col("season").cast("string")}
    )
    return _format_panel("seasons", season_rows, "year", "season").drop("scope")


def compute_ball_subtotals(star: StarSchema, scope: Scope) -> DataFrame:
    """Pre-aggregate deliveries by match, role and player. Panels accept the result in place of the fact table."""
    deliveries = _get_role_subtotals(_filter_by_scope(star.fact, star.match, scope))
    by_role = deliveries.groupingSets(
        [["match_id", role] for role in _PLAYER_ID_COLUMNS],
        "match_id",
        *_PLAYER_ID_COLUMNS,
    )
    role = when(grouping("batsman_id") == 0, "batsman_id").otherwise("bowler_id")
    return by_role.agg(
        role.alias("role"),
        *named(_build_sum_exprs("balls", "runs", "off_bat", "wickets", "sixes")),
    )


def _get_role_subtotals(fact: DataFrame, role: str = "bowler_id") -> DataFrame:
    """Return additive metrics for one role: filter pre-aggregated input, or derive them per delivery."""
    if "role" in fact.columns:
        return fact.filter(col("role") == role)
    conditions = {
        "balls": lit(True),
        "wickets": col("is_wicket"),
        "sixes": col("runs_scored") == 6,
    }
    with_indicators = fact.withColumns(
        {
            name: when(condition, 1).otherwise(0)
            for name, condition in conditions.items()
        }
    )
    return with_indicators.withColumnsRenamed(
        {"total_runs": "runs", "runs_scored": "off_bat"}
    )


def _filter_by_scope(fact: DataFrame, match: DataFrame, scope: Scope) -> DataFrame:
    if scope.year is None or "role" in fact.columns:
        return fact
    return prune_by_key_ranges(
        fact, scope.matches(match).select("match_id"), "match_id"
    )


def _build_sum_exprs(*metrics: str) -> dict[str, Column]:
    return {name: F.sum(name) for name in metrics}


def _aggregate_by_player_name(
    star: StarSchema, scope: Scope, role: str, *metrics: str
) -> DataFrame:
    """Sum metrics by scope and player name for known matches and players. Ids that share a name are merged."""
    matches = scope.matches(star.match).select("match_id", *scope.keys)
    subtotals = _get_role_subtotals(star.fact, role).withColumnRenamed(
        role, "player_id"
    )
    totals_by_id = aggregate_with_lookup(
        subtotals,
        matches,
        "match_id",
        [*scope.keys, "player_id"],
        _build_sum_exprs(*metrics),
    )
    by_name = scope.spread(totals_by_id.join(star.player, "player_id")).groupBy(
        "scope", "player_name"
    )
    return by_name.agg(*named(_build_sum_exprs(*metrics)))


def _format_panel(
    name: str,
    df: DataFrame,
    label_col: str,
    value_col: str,
    sample_size_col: str | None = None,
) -> DataFrame:
    return df.select(
        "scope",
        lit(name).alias("panel"),
        "place",
        col(label_col).alias("label"),
        col(value_col).cast("double").alias("value"),
        (col(sample_size_col) if sample_size_col else lit(None).cast("long")).alias(
            "sample_size"
        ),
    )
