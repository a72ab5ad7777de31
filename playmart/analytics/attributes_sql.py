"""DuckDB reference query for the denormalized songplays table, used in tests to validate the Spark job."""

from playmart.plans.star_sql import STAR_SCHEMA_CTES

DENORMALIZED_SONGPLAYS_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT *,
       (SELECT min(title) FROM staging_songs s WHERE s.song_id = p.song_id) AS title,
       (SELECT min(artist_name) FROM staging_songs s WHERE s.artist_id = p.artist_id) AS artist_name,
       (SELECT min(u.level) FROM offered_users u WHERE u.user_id = p.user_id) AS current_level,
       (SELECT min(gender) FROM offered_users u WHERE u.user_id = p.user_id) AS gender,
       hour(start_time)::INT AS hour, weekofyear(start_time)::INT AS week, dayofweek(start_time)::INT AS weekday
FROM songplays p
"""
