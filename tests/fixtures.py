"""A hand-built five-film catalogue covering the document edge cases.

All names, ids and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from marquee.sources.catalog import (
    FILM_WORK, GENRE, GENRE_FILM_WORK, PERSON, PERSON_FILM_WORK, Catalog,
)


def day(d: int) -> dt.datetime:
    return dt.datetime(2021, 1, d, tzinfo=dt.timezone.utc)


def edge_catalog(spark, renamed_p3: bool = False) -> Catalog:
    films = [
        ("f1", "Alpha", "The director's cuts", 8.6, day(1)),
        ("f2", "Beta", None, None, day(2)),
        ("f3", "Гамма", "Звёздные войны", 7.0, day(1)),
        ("f4", "Delta", None, 5.5, day(3)),
        ("f5", "Epsilon", None, None, None),
    ]
    genres = [("g1", "Drama", day(1)), ("g2", "Action", day(4))]
    people = [
        ("p1", "Ann Lee", day(1)),
        ("p2", "Ann Lee", day(1)),
        ("p3", "Bo Kim Jr." if renamed_p3 else "Bo Kim", day(7) if renamed_p3 else day(5)),
        ("p4", "Cy Roe", day(6)),
    ]
    genre_links = [("f1", "g1"), ("f1", "g1"), ("f1", "g2"), ("f3", "g1"), ("f4", "g1"), ("f4", "g9")]
    credits = [
        ("f1", "p1", "actor"), ("f1", "p2", "actor"), ("f1", "p3", "director"), ("f1", "p3", "writer"),
        ("f3", "p3", "actor"), ("f4", "p4", "producer"), ("f4", "p9", "actor"),
    ]
    return Catalog(
        film_work=spark.createDataFrame(films, FILM_WORK),
        genre=spark.createDataFrame(genres, GENRE),
        person=spark.createDataFrame(people, PERSON),
        genre_film_work=spark.createDataFrame(genre_links, GENRE_FILM_WORK),
        person_film_work=spark.createDataFrame(credits, PERSON_FILM_WORK),
    )
