"""Graph analytics for artists and tracks: entity resolution, session co-occurrence and PageRank."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.analytics.listening import SESSION_KEY, TRACK_KEY, get_play_events
from playmart.analytics.sessions import count_transitions
from playmart.functions.text import normalize_text
from playmart.operators.components import find_component_roots
from playmart.operators.itemsets import find_frequent_itemsets
from playmart.operators.joins import splittable_join
from playmart.operators.numbering import with_temporary_ids
from playmart.operators.pagerank import pagerank
from playmart.operators.ranking import count_by
from playmart.operators.similarity import find_similar_items
from playmart.storage import materialize


def resolve_artist_identities(song_rows: DataFrame) -> DataFrame:
    """Group artist IDs linked directly or transitively by a shared name, using the minimum ID as the group ID."""
    valid_songs = song_rows.filter("artist_id IS NOT NULL")
    names = (
        valid_songs.select("artist_id", normalize_text("artist_name").alias("name"))
        .filter("name <> ''")
        .distinct()
    )
    # Linking each ID to the minimum ID for its name connects the group with only one edge per ID.
    min_ids = names.groupBy("name").agg(expr("min(artist_id) AS anchor"))
    roots = find_component_roots(
        splittable_join(names, min_ids, ["name"]).select("artist_id", "anchor")
    )

    artists = (
        valid_songs.select("artist_id")
        .distinct()
        .join(roots, expr("artist_id = node"), "left")
    )
    artist_groups = artists.selectExpr(
        "artist_id", "coalesce(root, artist_id) AS group_id"
    )
    non_root_counts = count_by(roots, [expr("root AS group_id")], "others")
    return splittable_join(
        artist_groups, non_root_counts, ["group_id"], "left"
    ).selectExpr("artist_id", "group_id", "1 + coalesce(others, 0) AS group_size")


def compute_track_pagerank(events: DataFrame) -> DataFrame:
    """Compute PageRank for every played track, using track transitions within sessions as edges."""
    tracks = with_temporary_ids(
        get_play_events(events).select(*TRACK_KEY).distinct(), "node"
    )
    next_track_key = ["next_artist", "next_song"]
    edges = splittable_join(
        count_transitions(events), tracks.toDF(*TRACK_KEY, "source"), TRACK_KEY
    )
    edges = splittable_join(
        edges, tracks.toDF(*next_track_key, "target"), next_track_key
    )
    edges = materialize(
        edges.selectExpr("source", "target", "transitions AS weight"), "track-links"
    )
    return tracks.join(pagerank(tracks.select("node"), edges), "node").select(
        *TRACK_KEY, "score"
    )


def find_similar_artists(
    events: DataFrame, size: int = 5, min_sessions: int = 2
) -> DataFrame:
    """Return the most similar artists for each artist, ranked by the Jaccard similarity of their sessions."""
    return find_similar_items(
        get_play_events(events), SESSION_KEY, "artist", size, min_sessions
    ).selectExpr(
        "item AS artist",
        "rank AS similar_rank",
        "other AS similar_artist",
        "shared AS shared_sessions",
        "similarity",
    )


def find_frequent_artist_sets(
    events: DataFrame,
    max_size: int = 4,
    min_sessions: int = 10,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find sets of artists that frequently co-occur in a session."""
    itemsets = find_frequent_itemsets(
        get_play_events(events),
        SESSION_KEY,
        "artist",
        max_size,
        min_sessions,
        min_share,
    )
    return itemsets.toDF("artists", "session_count", "support")
