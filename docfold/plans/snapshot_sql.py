"""DuckDB SQL stating what a copy of the source tables holds."""

SOURCE_SNAPSHOT_SQL = """
SELECT source, id, title, description, rating, type, first_name, last_name, name,
       film_work_id, person_id, genre_id, role, created, modified
FROM (
    SELECT 'film_work' AS source, * FROM film_work
    UNION ALL BY NAME SELECT 'person' AS source, * FROM person
    UNION ALL BY NAME SELECT 'genre' AS source, * FROM genre
    UNION ALL BY NAME SELECT 'person_film_work' AS source, * FROM person_film_work
    UNION ALL BY NAME SELECT 'genre_film_work' AS source, * FROM genre_film_work
)
"""
