"""Collaboration graph of people who have co-directed a title.

The graph is bipartite, linking people to *teams* (distinct sets of directors). Its size is linear
in the number of credits, whereas a person-to-person edge list is quadratic in team size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import MISSING_MARKER, distinct_entries
from reelmart.operators.titles import with_director_names
from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import ScratchTable, materialize

# Only teams up to this size are expanded into member pairs.
MAX_SMALL_TEAM_SIZE = 16


def compute_degrees_of_separation(
    title_crew: DataFrame, name_basics: DataFrame
) -> DataFrame:
    """Return each director's name, co-director count and distance from the highest-degree one."""
    members = materialize(get_team_members(title_crew))
    degrees = ScratchTable(
        count_co_directors(members), centre="min(struct(-co_directors, nconst)).nconst"
    )
    source = degrees.rows.filter(F.col("nconst") == degrees.figures["centre"]).select(
        "nconst"
    )
    return (
        with_director_names(degrees.rows, name_basics, "nconst")
        .join(
            compute_shortest_distances(source, members.filter("team_size > 1")),
            "nconst",
            "left",
        )
        .select("nconst", "director_name", "co_directors", "distance")
    )


def get_team_members(title_crew: DataFrame) -> DataFrame:
    """Return one row per team and member, deduplicating teams across titles."""
    return (
        title_crew.groupBy(
            F.sort_array(distinct_entries("directors", MISSING_MARKER)).alias("people")
        )
        .agg(F.expr("min(tconst) AS team"))
        .selectExpr("team", "size(people) AS team_size", "explode(people) AS nconst")
    )


def count_co_directors(members: DataFrame) -> DataFrame:
    """Compute the exact number of distinct co-directors for each person.

    People in the same set of large teams share a ``circle`` key, so their neighbours are computed
    once per group. Neighbours from small teams are added unless the group already includes them.
    """
    large_teams = members.filter(f"team_size > {MAX_SMALL_TEAM_SIZE}")
    small_teams = members.filter(f"team_size <= {MAX_SMALL_TEAM_SIZE}")
    groups = large_teams.groupBy("nconst").agg(
        F.expr(
            "struct(bit_xor(xxhash64(1, team)), bit_xor(xxhash64(2, team))) AS circle"
        )
    )
    representatives = groups.groupBy("circle").agg(F.expr("min(nconst) AS nconst"))

    def find_neighbours(
        memberships: DataFrame, teams: DataFrame, key_col: str
    ) -> DataFrame:
        team_members = teams.selectExpr("team", "nconst AS colleague")
        return (
            join_lookup(team_members, memberships, "team")
            .select(key_col, "colleague")
            .distinct()
        )

    group_neighbours = find_neighbours(
        join_lookup(large_teams, representatives, "nconst"), large_teams, "circle"
    )
    small_team_pairs = join_lookup(
        find_neighbours(small_teams, small_teams, "nconst"), groups, "nconst", "left"
    )
    extra_pairs = join_lookup(
        small_team_pairs, group_neighbours, ["circle", "colleague"], "anti"
    )
    # Each person appears exactly once as their own neighbour, so subtract one.
    return (
        join_lookup(groups, group_neighbours.groupBy("circle").count(), "circle")
        .select("nconst", "count")
        .union(extra_pairs.selectExpr("nconst", "1L"))
        .groupBy("nconst")
        .agg(F.expr("sum(count) - 1 AS co_directors"))
    )


def compute_shortest_distances(sources: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the shortest path length from ``sources`` to every reachable person.

    Uses breadth-first search. A level's neighbours are in the previous, same or next level, so the
    visited check needs only the last two levels. Memberships of visited people are pruned whenever
    enough of them have accumulated.
    """
    levels = [sources]
    num_memberships = members.count()
    first_unpruned_level = 0
    num_unpruned = 0
    while True:
        teams = join_lookup(members, levels[-1], "nconst", "semi").select("team")
        neighbours = (
            join_lookup(members, teams.distinct(), "team", "semi")
            .select("nconst")
            .distinct()
        )
        frontier = ScratchTable(
            neighbours.join(reduce(DataFrame.union, levels[-2:]), "nconst", "anti")
        )
        if not frontier.size:
            break
        if 8 * num_unpruned > num_memberships:
            visited = reduce(DataFrame.union, levels[first_unpruned_level:])
            remaining = ScratchTable(join_lookup(members, visited, "nconst", "anti"))
            members = remaining.rows
            num_memberships = remaining.size
            first_unpruned_level = len(levels)
            num_unpruned = 0
        levels.append(frontier.rows)
        num_unpruned += frontier.size
    distances = [
        level.selectExpr("nconst", f"{depth} AS distance")
        for depth, level in enumerate(levels)
    ]
    return reduce(DataFrame.union, distances)
