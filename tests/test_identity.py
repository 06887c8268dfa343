"""Spellings and namesakes. The names, and the damage done to them, are made up for the test."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.types import StructField, StructType

from scorebox.identity import namesakes, spellings
from scorebox.identity.queries import team_alias_candidates
from scorebox.operators.frames import from_rows
from scorebox.schemas import (
    LINE_NO,
    LONG,
    RAW_DELIVERIES,
    RAW_MATCHES,
    TEAM_ALIASES,
    RawTables,
)
from tests.compare import query_duckdb, assert_same_rows, data_dir
from tests.rows import rows, table


def linked(left: str, right: str) -> bool:
    normalised = (
        " ".join(unicodedata.normalize("NFC", name).lower().split())
        for name in (left, right)
    )
    left, right = sorted(normalised, key=len)
    if left == right or len(left) < 8:
        return left == right
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(right[:i] + right[i + 1 :] == left for i in range(len(right)))


def test_name_clusters_match_brute_force_connected_components(spark):
    rng = random.Random(9)
    names = [
        "".join(rng.choices("ab🏏", weights=[6, 6, 1], k=rng.randrange(7, 11)))
        for _ in range(150)
    ]
    names += ["JK Émond", unicodedata.normalize("NFD", "jk  émond\t"), "JK Émodn"]
    names += ["Al Roy", "Al Rey", "al roy", " ", None]
    records = [(rng.choice(names), name) for name in names]
    name_counts = Counter(
        name for record in records for name in record if name and name.strip()
    )
    clusters = []
    for name in name_counts:
        linked_clusters = [
            cluster
            for cluster in clusters
            if any(linked(name, member) for member in cluster)
        ]
        clusters = [
            cluster for cluster in clusters if cluster not in linked_clusters
        ] + [{name}.union(*linked_clusters)]
    expected = [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda member: (-name_counts[member], member)),
            len(cluster),
        )
        for cluster in clusters
        for name in cluster
    ]
    assert max(map(len, clusters)) > 5
    assert rows(
        spellings.cluster_player_names(
            from_rows(spark, records, "batter string, bowler string")
        )
    ) == sorted(expected)


def test_splits_namesakes_but_not_a_player_who_transfers_and_returns(spark):
    rng = random.Random(10)
    team_by_squad = {"first": "Ants", "second": "Ants", "third": "Bees"}
    matches, balls = [], []
    for year in (2022, 2023, 2024):
        for day in range(1, 7):
            for squad, team in team_by_squad.items():
                line_up = [
                    "Common",
                    *rng.sample([f"{squad} {n}" for n in range(11)], 9),
                ]
                line_up += ["Mover"] * (
                    (squad, year) in (("first", 2022), ("third", 2023), ("first", 2024))
                )
                matches.append({"id": len(matches) + 1, "date": f"{year}-5-{day}"})
                ball = {
                    "match_id": len(matches),
                    "inning": 1,
                    "bowler": "Guest",
                    "batsman_runs": len(squad),
                }
                raw_team_name = "Old Ants" if (team, year) == ("Ants", 2022) else team
                balls += [
                    ball | {"batter": name, "batting_team": raw_team_name}
                    for name in line_up
                ]
    balls += [
        balls[0],
        balls[0] | {"batter": " Common", "batting_team": "Atns", "batsman_runs": None},
        {},
    ]

    def with_line_no(schema: StructType) -> StructType:
        return StructType([StructField(LINE_NO, LONG), *schema])

    aliases_df = from_rows(spark, [("Old Ants", "Ants")], TEAM_ALIASES)
    raw = RawTables(
        table(spark, with_line_no(RAW_MATCHES), matches),
        table(spark, with_line_no(RAW_DELIVERIES), balls),
        aliases_df,
    )
    careers = rows(
        namesakes.compute_namesake_careers(raw),
        "player_name",
        "namesake",
        "last_team",
        "matches",
        "runs",
    )
    assert [career for career in careers if career[0] in ("Common", "Mover")] == [
        ("Common", 1, "Ants", 18, 90),
        ("Common", 2, "Ants", 18, 108),
        ("Common", 3, "Bees", 18, 90),
        ("Mover", 1, "Ants", 18, 90),
    ]
    assert {name for name, namesake, *_ in careers if namesake > 1} == {"Common"}


def test_venue_names_cluster_with_or_without_city_suffix(spark):
    venues = [
        "North Park",
        "North Park",
        "north park, Alpha",
        " Nort Park",
        "East Oval",
        None,
    ]
    clusters_df = spellings.cluster_venue_names(
        from_rows(spark, [(venue,) for venue in venues], "venue string")
    )
    assert rows(clusters_df, "canonical", "uses") == [
        ("East Oval", 1),
        *[("North Park", n) for n in (1, 1, 2)],
    ]


def test_same_venue_name_in_different_cities_is_not_merged(spark):
    venues = [
        "East Oval, Alphaville",
        "East Oval, Alphaville",
        "East Oval, Alphavile",
        "East Oval, Beta",
        "East Oval",
    ]
    clusters_df = spellings.cluster_venue_names(
        from_rows(spark, [(venue,) for venue in venues], "venue string")
    )
    assert [name for (name,) in rows(clusters_df, "canonical")] == [
        "East Oval",
        *venues[:2],
        "East Oval, Beta",
    ]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_detects_known_team_renames_without_alias_table(spark, name):
    known_aliases = query_duckdb(
        data_dir(name),
        "FROM team_aliases WHERE old_name IN (SELECT team1 FROM raw_matches)",
    )
    assert_same_rows(
        team_alias_candidates(spark, data_dir(name)).select("old_name", "new_name"),
        known_aliases,
    )
