"""DuckDB reference queries for the rankings, used in tests to validate the Spark jobs."""

from playmart.plans.star_sql import STAR_SCHEMA_CTES

TOP_TITLES_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT title, count(*) AS play_count FROM songplays JOIN songs USING (song_id)
GROUP BY ALL ORDER BY play_count DESC, title LIMIT 10
"""

TOP_LOCATIONS_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT location, count(*) AS play_count FROM songplays
GROUP BY ALL ORDER BY play_count DESC, location NULLS FIRST LIMIT 10
"""

TOP_ARTISTS_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT artist_id, (SELECT min(artist_name) FROM staging_songs s WHERE s.artist_id = p.artist_id) AS name,
       count(*) AS play_count, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs_played
FROM songplays p GROUP BY artist_id ORDER BY play_count DESC, artist_id LIMIT 10
"""

WEEKLY_CHART_SQL = f"""
WITH {STAR_SCHEMA_CTES},
chart AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, song_id))::INT AS chart_rank
    FROM (
        SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS play_count
        FROM songplays GROUP BY ALL
    )
    QUALIFY chart_rank <= 10
)
SELECT week_start, chart_rank, song_id, play_count,
       (SELECT chart_rank FROM chart b WHERE b.song_id = c.song_id AND b.week_start = c.week_start - 7)
           AS previous_rank,
       (SELECT count(*) FROM chart b WHERE b.song_id = c.song_id AND b.week_start <= c.week_start)::INT
           AS weeks_on_chart
FROM chart c
"""

TOP_SONGS_BY_LOCATION_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY play_count DESC, song_id))::INT AS song_rank,
       song_id, play_count,
       (play_count / sum(play_count) OVER (PARTITION BY location))
           / (sum(play_count) OVER (PARTITION BY song_id) / sum(play_count) OVER ()) AS lift
FROM (SELECT location, song_id, count(*) AS play_count FROM songplays GROUP BY ALL)
QUALIFY song_rank <= 3
"""

TRENDING_SONGS_SQL = f"""
WITH {STAR_SCHEMA_CTES},
daily AS (SELECT start_time::DATE AS play_date, song_id, count(*) AS play_count FROM songplays GROUP BY ALL)
SELECT *, 7 * play_count / nullif(previous_plays, 0) AS growth
FROM (
    SELECT d.*, coalesce(sum(b.play_count), 0)::BIGINT AS previous_plays
    FROM daily d LEFT JOIN daily b ON b.song_id = d.song_id AND d.play_date - b.play_date BETWEEN 1 AND 7
    GROUP BY ALL
)
WHERE play_count >= 5 AND 7 * play_count >= 3 * previous_plays
"""

LONG_TAIL_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT song_id, play_count, row_number() OVER ranking AS song_rank,
       sum(play_count) OVER ranking / nullif(sum(play_count) OVER (), 0) AS cumulative_share
FROM (
    SELECT song_id, count(user_id) AS play_count
    FROM (SELECT DISTINCT song_id FROM staging_songs WHERE song_id IS NOT NULL) LEFT JOIN songplays USING (song_id)
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY play_count DESC, song_id)
"""
